WITH bat AS (
  SELECT playerID, yearID, AB AS base, R, H, X2B, X3B, HR, RBI, SO FROM batting
  UNION ALL SELECT playerID, yearID, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting_post), pit AS (
  SELECT playerID, yearID, IPOuts AS base, ER, H AS HA, HR AS HRA, BB, SO AS SOF FROM pitching
  UNION ALL SELECT playerID, yearID, IPOuts, ER, H, HR, BB, SO FROM pitching_post), long AS (
  SELECT playerID, yearID, base, UNNEST(['R', 'H', 'X2B', 'X3B', 'HR', 'RBI', 'SO']) AS measure,
         UNNEST([R, H, X2B, X3B, HR, RBI, SO]) AS value FROM bat
  UNION ALL SELECT playerID, yearID, base, UNNEST(['ER', 'HA', 'HRA', 'BB', 'SOF']), UNNEST([ER, HA, HRA, BB, SOF]) FROM pit), usable AS (
  SELECT * FROM long WHERE base IS NOT NULL AND value IS NOT NULL), rates AS (
  SELECT yearID, measure, sum(value)::DOUBLE / sum(base) AS rate FROM usable GROUP BY ALL HAVING sum(base) <> 0), indexes AS (
  SELECT playerID, measure, CASE WHEN sum(base * rate) <> 0 THEN sum(value)::DOUBLE / sum(base * rate) END AS value
  FROM usable JOIN rates USING (yearID, measure) GROUP BY ALL), players AS (
  SELECT playerID FROM bat UNION SELECT playerID FROM pit), labels AS (
  SELECT playerID, CASE WHEN bool_or(inducted IS NOT DISTINCT FROM 'Y') THEN 'Y' ELSE 'N' END AS inducted
  FROM nominations WHERE category = 'Player' AND playerID IS NOT NULL GROUP BY playerID)
SELECT p.playerID, max(value) FILTER (measure = 'R') AS R_index, max(value) FILTER (measure = 'H') AS H_index,
       max(value) FILTER (measure = 'X2B') AS X2B_index, max(value) FILTER (measure = 'X3B') AS X3B_index,
       max(value) FILTER (measure = 'HR') AS HR_index, max(value) FILTER (measure = 'RBI') AS RBI_index,
       max(value) FILTER (measure = 'SO') AS SO_index, max(value) FILTER (measure = 'ER') AS ER_index,
       max(value) FILTER (measure = 'HA') AS HA_index, max(value) FILTER (measure = 'HRA') AS HRA_index,
       max(value) FILTER (measure = 'BB') AS BB_index, max(value) FILTER (measure = 'SOF') AS SOF_index, any_value(l.inducted) AS inducted
FROM players p LEFT JOIN indexes i ON i.playerID = p.playerID LEFT JOIN labels l ON l.playerID = p.playerID
GROUP BY p.playerID
