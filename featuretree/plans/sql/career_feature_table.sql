WITH labels AS (
  SELECT playerID, CASE WHEN max(CASE WHEN inducted = 'Y' THEN 1 ELSE 0 END) = 1 THEN 'Y' ELSE 'N' END AS inducted
  FROM nominations WHERE category = 'Player' AND playerID IS NOT NULL
  GROUP BY playerID), bat AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActiveBatting, CAST(sum(G) AS BIGINT) AS GBatting,
         CAST(sum(AB) AS BIGINT) AS AB, CAST(sum(R) AS BIGINT) AS R, CAST(sum(H) AS BIGINT) AS H, CAST(sum(X2B) AS BIGINT) AS X2B, CAST(sum(X3B) AS BIGINT) AS X3B, CAST(sum(HR) AS BIGINT) AS HR, CAST(sum(RBI) AS BIGINT) AS RBI, CAST(sum(SO) AS BIGINT) AS SO
  FROM (SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting UNION ALL SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting_post)
  GROUP BY playerID), fld AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActiveFielding, CAST(sum(G) AS BIGINT) AS GFielding,
         CAST(sum(PO) AS BIGINT) AS PO, CAST(sum(A) AS BIGINT) AS A, CAST(sum(E) AS BIGINT) AS E, CAST(sum(DP) AS BIGINT) AS DP, CAST(sum(PB) AS BIGINT) AS PB, CAST(sum(SB) AS BIGINT) AS SB, CAST(sum(CS) AS BIGINT) AS CS
  FROM (SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_of_split
        UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_post)
  GROUP BY playerID), pit AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActivePitching, CAST(sum(W) AS BIGINT) AS W, CAST(sum(L) AS BIGINT) AS L,
         CAST(sum(G) AS BIGINT) AS GPitching, CAST(sum(SHO) AS BIGINT) AS SHO, CAST(sum(SV) AS BIGINT) AS SV, CAST(sum(IPOuts) AS BIGINT) AS IPOuts, CAST(sum(H) AS BIGINT) AS HA, CAST(sum(ER) AS BIGINT) AS ER,
         CAST(sum(HR) AS BIGINT) AS HRA, CAST(sum(BB) AS BIGINT) AS BB, CAST(sum(SO) AS BIGINT) AS SOF, CAST(sum(BFP) AS BIGINT) AS BFP
  FROM (SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching UNION ALL SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching_post)
  GROUP BY playerID), corrected AS (
  SELECT l.playerID, b.yearsActiveBatting, b.GBatting, b.AB, b.R, b.H, b.X2B, b.X3B, b.HR, b.RBI, b.SO, f.yearsActiveFielding, f.GFielding, f.PO, f.A, f.E, f.DP, f.PB, f.SB, f.CS, p.yearsActivePitching, p.W, p.L, p.GPitching, p.SHO, p.SV, p.IPOuts, p.HA, p.ER, p.HRA, p.BB, p.SOF, p.BFP, m.debut, l.inducted
  FROM labels l
  LEFT JOIN bat b ON b.playerID = l.playerID
  LEFT JOIN fld f ON f.playerID = l.playerID
  LEFT JOIN pit p ON p.playerID = l.playerID
  LEFT JOIN people m ON m.playerID = l.playerID)
SELECT * FROM corrected
