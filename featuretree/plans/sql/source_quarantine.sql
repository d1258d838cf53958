SELECT 'batting' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM batting WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'batting_post' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM batting_post WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'fielding' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM fielding WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'fielding_of_split' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM fielding_of_split WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'fielding_post' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM fielding_post WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'pitching' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM pitching WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
UNION ALL
SELECT 'pitching_post' AS source, CASE WHEN playerID IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason,
       playerID, CAST(count(*) AS BIGINT) AS rows
FROM pitching_post WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)
GROUP BY ALL
