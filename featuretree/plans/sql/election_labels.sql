WITH labels AS (
  SELECT playerID, CASE WHEN max(CASE WHEN inducted = 'Y' THEN 1 ELSE 0 END) = 1 THEN 'Y' ELSE 'N' END AS inducted
  FROM nominations WHERE category = 'Player' AND playerID IS NOT NULL
  GROUP BY playerID)
SELECT * FROM labels
