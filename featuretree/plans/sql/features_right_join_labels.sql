WITH fld AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActiveFielding, CAST(sum(G) AS BIGINT) AS GFielding,
         CAST(sum(PO) AS BIGINT) AS PO, CAST(sum(A) AS BIGINT) AS A, CAST(sum(E) AS BIGINT) AS E, CAST(sum(DP) AS BIGINT) AS DP, CAST(sum(PB) AS BIGINT) AS PB, CAST(sum(SB) AS BIGINT) AS SB, CAST(sum(CS) AS BIGINT) AS CS
  FROM (SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_of_split
        UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_post)
  GROUP BY playerID), player_rows AS (SELECT playerID, inducted FROM nominations WHERE category = 'Player'),
elected AS (SELECT playerID, inducted FROM player_rows WHERE inducted = 'Y'),
faithful AS (
  SELECT playerID, inducted FROM elected
  UNION ALL
  SELECT DISTINCT playerID, inducted FROM player_rows
  WHERE playerID NOT IN (SELECT playerID FROM elected))
SELECT h.playerID AS label_id, h.inducted, f.playerID AS fielding_id, f.yearsActiveFielding
FROM fld f RIGHT JOIN faithful h ON f.playerID = h.playerID
