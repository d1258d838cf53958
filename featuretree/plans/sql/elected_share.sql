WITH player_rows AS (SELECT playerID, inducted FROM nominations WHERE category = 'Player'),
elected AS (SELECT playerID, inducted FROM player_rows WHERE inducted = 'Y'),
faithful AS (
  SELECT playerID, inducted FROM elected
  UNION ALL
  SELECT DISTINCT playerID, inducted FROM player_rows
  WHERE playerID NOT IN (SELECT playerID FROM elected))
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE inducted = 'Y') AS BIGINT) AS positives,
       100.0 * count(*) FILTER (WHERE inducted = 'Y') / count(*) AS positive_pct
FROM faithful
