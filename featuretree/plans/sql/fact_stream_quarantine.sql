SELECT 'batting' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM batting GROUP BY ALL
UNION ALL
SELECT 'batting_post' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM batting_post GROUP BY ALL
UNION ALL
SELECT 'fielding' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM fielding GROUP BY ALL
UNION ALL
SELECT 'fielding_of_split' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM fielding_of_split GROUP BY ALL
UNION ALL
SELECT 'fielding_post' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM fielding_post GROUP BY ALL
UNION ALL
SELECT 'pitching' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM pitching GROUP BY ALL
UNION ALL
SELECT 'pitching_post' AS source,
       CASE WHEN playerID IS NULL THEN 'null_id'
            WHEN playerID IN (SELECT playerID FROM people) THEN NULL ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM pitching_post GROUP BY ALL
