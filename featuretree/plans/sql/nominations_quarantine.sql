WITH failing AS (
  SELECT * FROM nominations WHERE playerID IS NULL OR playerID NOT IN (SELECT playerID FROM people)),
near AS (
  SELECT lower(regexp_replace(playerID, '^\s+|\s+$', '', 'g')) AS norm, min(playerID) AS matched_id
  FROM people GROUP BY 1),
tagged AS (
  SELECT f.playerID, f.category, n.matched_id,
         CASE WHEN f.playerID IS NULL THEN 'null_id' WHEN n.matched_id IS NOT NULL THEN 'near_match'
              ELSE 'unknown_id' END AS reason
  FROM failing f LEFT JOIN near n ON n.norm = lower(regexp_replace(f.playerID, '^\s+|\s+$', '', 'g')))
SELECT reason, playerID, category, CASE WHEN reason = 'near_match' THEN matched_id END AS matched_id,
       CAST(count(*) AS BIGINT) AS rows
FROM tagged GROUP BY ALL
