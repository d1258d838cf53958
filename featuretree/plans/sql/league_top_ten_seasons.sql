WITH seasons AS (
  SELECT playerID, yearID, lgID, UNNEST(['R', 'H', 'X2B', 'X3B', 'HR', 'RBI']) AS measure,
         UNNEST([sum(R), sum(H), sum(X2B), sum(X3B), sum(HR), sum(RBI)]) AS value
  FROM (SELECT DISTINCT * FROM batting) GROUP BY playerID, yearID, lgID
  UNION ALL
  SELECT playerID, yearID, lgID, UNNEST(['W', 'SHO', 'SV', 'SOF']), UNNEST([sum(W), sum(SHO), sum(SV), sum(SO)])
  FROM (SELECT DISTINCT * FROM pitching) GROUP BY playerID, yearID, lgID),
best AS (
  SELECT s.playerID, s.measure FROM seasons s
  WHERE s.value > 0 AND s.lgID IS NOT NULL AND 10 > (
    SELECT count(*) FROM seasons o
    WHERE o.yearID = s.yearID AND o.lgID = s.lgID AND o.measure = s.measure AND o.value > s.value)),
players AS (SELECT playerID FROM batting UNION SELECT playerID FROM pitching),
labels AS (
  SELECT playerID, CASE WHEN bool_or(inducted IS NOT DISTINCT FROM 'Y') THEN 'Y' ELSE 'N' END AS inducted
  FROM nominations WHERE category = 'Player' AND playerID IS NOT NULL GROUP BY playerID)
SELECT p.playerID,
  count(*) FILTER (measure = 'R') AS top_R, count(*) FILTER (measure = 'H') AS top_H,
  count(*) FILTER (measure = 'X2B') AS top_X2B, count(*) FILTER (measure = 'X3B') AS top_X3B,
  count(*) FILTER (measure = 'HR') AS top_HR, count(*) FILTER (measure = 'RBI') AS top_RBI,
  count(*) FILTER (measure = 'W') AS top_W, count(*) FILTER (measure = 'SHO') AS top_SHO,
  count(*) FILTER (measure = 'SV') AS top_SV, count(*) FILTER (measure = 'SOF') AS top_SOF,
  any_value(l.inducted) AS inducted
FROM players p LEFT JOIN best b ON b.playerID = p.playerID LEFT JOIN labels l ON l.playerID = p.playerID
GROUP BY p.playerID
