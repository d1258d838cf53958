WITH fld AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActiveFielding, CAST(sum(G) AS BIGINT) AS GFielding,
         CAST(sum(PO) AS BIGINT) AS PO, CAST(sum(A) AS BIGINT) AS A, CAST(sum(E) AS BIGINT) AS E, CAST(sum(DP) AS BIGINT) AS DP, CAST(sum(PB) AS BIGINT) AS PB, CAST(sum(SB) AS BIGINT) AS SB, CAST(sum(CS) AS BIGINT) AS CS
  FROM (SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_of_split
        UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_post)
  GROUP BY playerID), pit AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActivePitching, CAST(sum(W) AS BIGINT) AS W, CAST(sum(L) AS BIGINT) AS L,
         CAST(sum(G) AS BIGINT) AS GPitching, CAST(sum(SHO) AS BIGINT) AS SHO, CAST(sum(SV) AS BIGINT) AS SV, CAST(sum(IPOuts) AS BIGINT) AS IPOuts, CAST(sum(H) AS BIGINT) AS HA, CAST(sum(ER) AS BIGINT) AS ER,
         CAST(sum(HR) AS BIGINT) AS HRA, CAST(sum(BB) AS BIGINT) AS BB, CAST(sum(SO) AS BIGINT) AS SOF, CAST(sum(BFP) AS BIGINT) AS BFP
  FROM (SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching UNION ALL SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching_post)
  GROUP BY playerID)
SELECT f.playerID, f.yearsActiveFielding, f.GFielding, p.playerID AS pitching_id,
       p.yearsActivePitching, p.GPitching
FROM fld f LEFT JOIN pit p ON f.playerID = p.playerID
