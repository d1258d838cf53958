SELECT 'batting' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM batting GROUP BY ALL)
UNION ALL
SELECT 'batting_post' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM batting_post GROUP BY ALL)
UNION ALL
SELECT 'fielding' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM fielding GROUP BY ALL)
UNION ALL
SELECT 'fielding_of_split' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM fielding_of_split GROUP BY ALL)
UNION ALL
SELECT 'fielding_post' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM fielding_post GROUP BY ALL)
UNION ALL
SELECT 'pitching' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM pitching GROUP BY ALL)
UNION ALL
SELECT 'pitching_post' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM pitching_post GROUP BY ALL)
UNION ALL
SELECT 'nominations' AS "table", CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM nominations GROUP BY ALL)
