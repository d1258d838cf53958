SELECT 'people' AS "table", CAST(count(*) AS BIGINT) AS rows FROM people
UNION ALL
SELECT 'batting' AS "table", CAST(count(*) AS BIGINT) AS rows FROM batting
UNION ALL
SELECT 'batting_post' AS "table", CAST(count(*) AS BIGINT) AS rows FROM batting_post
UNION ALL
SELECT 'pitching' AS "table", CAST(count(*) AS BIGINT) AS rows FROM pitching
UNION ALL
SELECT 'pitching_post' AS "table", CAST(count(*) AS BIGINT) AS rows FROM pitching_post
UNION ALL
SELECT 'fielding' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fielding
UNION ALL
SELECT 'fielding_of_split' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fielding_of_split
UNION ALL
SELECT 'fielding_post' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fielding_post
UNION ALL
SELECT 'nominations' AS "table", CAST(count(*) AS BIGINT) AS rows FROM nominations
