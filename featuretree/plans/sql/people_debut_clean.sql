WITH t AS (
  SELECT playerID, debut, regexp_replace(debut, '^\s+|\s+$', '', 'g') AS t FROM people),
d AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(substr(t, 1, 10) AS DATE) END AS debut_date
  FROM t)
SELECT playerID, debut_date, CAST(year(debut_date) AS INTEGER) AS debut_year,
  CASE WHEN debut IS NULL THEN 'null' WHEN t = '' THEN 'empty'
       WHEN debut_date IS NOT NULL AND regexp_full_match(debut, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'ok'
       WHEN debut_date IS NOT NULL THEN 'repaired' ELSE 'invalid' END AS status
FROM d
