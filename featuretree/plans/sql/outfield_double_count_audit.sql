WITH split AS (
  SELECT s.playerID, s.G, EXISTS (
      SELECT 1 FROM fielding f
      WHERE f.playerID = s.playerID AND f.yearID = s.yearID AND f.stint = s.stint AND f.Pos = 'OF') AS restated
  FROM fielding_of_split s),
games AS (
  SELECT playerID, G, 0 AS again, 0 AS only_split FROM fielding
  UNION ALL SELECT playerID, G, 0, 0 FROM fielding_post
  UNION ALL SELECT playerID, G, CASE WHEN restated THEN G ELSE 0 END, CASE WHEN restated THEN 0 ELSE G END FROM split)
SELECT playerID, SUM(G) AS GFielding, COALESCE(SUM(again), 0) AS restated_games,
  COALESCE(SUM(only_split), 0) AS split_only_games,
  COALESCE(SUM(again), 0)::DOUBLE / NULLIF(SUM(G), 0) AS restated_share
FROM games GROUP BY playerID
