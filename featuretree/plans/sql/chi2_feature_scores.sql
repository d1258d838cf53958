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
  LEFT JOIN people m ON m.playerID = l.playerID), prepared AS (SELECT playerID, CAST(coalesce(yearsActiveBatting, 0) AS DOUBLE) AS yearsActiveBatting, CAST(coalesce(GBatting, 0) AS DOUBLE) AS GBatting, CAST(coalesce(AB, 0) AS DOUBLE) AS AB, CAST(coalesce(R, 0) AS DOUBLE) AS R, CAST(coalesce(H, 0) AS DOUBLE) AS H, CAST(coalesce(X2B, 0) AS DOUBLE) AS X2B, CAST(coalesce(X3B, 0) AS DOUBLE) AS X3B, CAST(coalesce(HR, 0) AS DOUBLE) AS HR, CAST(coalesce(RBI, 0) AS DOUBLE) AS RBI, CAST(coalesce(SO, 0) AS DOUBLE) AS SO, CAST(coalesce(yearsActiveFielding, 0) AS DOUBLE) AS yearsActiveFielding, CAST(coalesce(GFielding, 0) AS DOUBLE) AS GFielding, CAST(coalesce(PO, 0) AS DOUBLE) AS PO, CAST(coalesce(A, 0) AS DOUBLE) AS A, CAST(coalesce(E, 0) AS DOUBLE) AS E, CAST(coalesce(DP, 0) AS DOUBLE) AS DP, CAST(coalesce(PB, 0) AS DOUBLE) AS PB, CAST(coalesce(SB, 0) AS DOUBLE) AS SB, CAST(coalesce(CS, 0) AS DOUBLE) AS CS, CAST(coalesce(yearsActivePitching, 0) AS DOUBLE) AS yearsActivePitching, CAST(coalesce(W, 0) AS DOUBLE) AS W, CAST(coalesce(L, 0) AS DOUBLE) AS L, CAST(coalesce(GPitching, 0) AS DOUBLE) AS GPitching, CAST(coalesce(SHO, 0) AS DOUBLE) AS SHO, CAST(coalesce(SV, 0) AS DOUBLE) AS SV, CAST(coalesce(IPOuts, 0) AS DOUBLE) AS IPOuts, CAST(coalesce(HA, 0) AS DOUBLE) AS HA, CAST(coalesce(ER, 0) AS DOUBLE) AS ER, CAST(coalesce(HRA, 0) AS DOUBLE) AS HRA, CAST(coalesce(BB, 0) AS DOUBLE) AS BB, CAST(coalesce(SOF, 0) AS DOUBLE) AS SOF, CAST(coalesce(BFP, 0) AS DOUBLE) AS BFP, CAST(trim(substr(CASE WHEN debut IS NULL OR debut = '' THEN '0' ELSE debut END, 1, 4)) AS DOUBLE) AS debut, CASE WHEN inducted = 'Y' THEN 1.0 ELSE 0.0 END AS label FROM corrected), sums AS (SELECT 1 AS position, 'yearsActiveBatting' AS feature, sum(yearsActiveBatting) AS s, sum(yearsActiveBatting * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 2 AS position, 'GBatting' AS feature, sum(GBatting) AS s, sum(GBatting * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 3 AS position, 'AB' AS feature, sum(AB) AS s, sum(AB * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 4 AS position, 'R' AS feature, sum(R) AS s, sum(R * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 5 AS position, 'H' AS feature, sum(H) AS s, sum(H * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 6 AS position, 'X2B' AS feature, sum(X2B) AS s, sum(X2B * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 7 AS position, 'X3B' AS feature, sum(X3B) AS s, sum(X3B * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 8 AS position, 'HR' AS feature, sum(HR) AS s, sum(HR * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 9 AS position, 'RBI' AS feature, sum(RBI) AS s, sum(RBI * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 10 AS position, 'SO' AS feature, sum(SO) AS s, sum(SO * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 11 AS position, 'yearsActiveFielding' AS feature, sum(yearsActiveFielding) AS s, sum(yearsActiveFielding * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 12 AS position, 'GFielding' AS feature, sum(GFielding) AS s, sum(GFielding * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 13 AS position, 'PO' AS feature, sum(PO) AS s, sum(PO * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 14 AS position, 'A' AS feature, sum(A) AS s, sum(A * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 15 AS position, 'E' AS feature, sum(E) AS s, sum(E * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 16 AS position, 'DP' AS feature, sum(DP) AS s, sum(DP * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 17 AS position, 'PB' AS feature, sum(PB) AS s, sum(PB * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 18 AS position, 'SB' AS feature, sum(SB) AS s, sum(SB * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 19 AS position, 'CS' AS feature, sum(CS) AS s, sum(CS * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 20 AS position, 'yearsActivePitching' AS feature, sum(yearsActivePitching) AS s, sum(yearsActivePitching * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 21 AS position, 'W' AS feature, sum(W) AS s, sum(W * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 22 AS position, 'L' AS feature, sum(L) AS s, sum(L * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 23 AS position, 'GPitching' AS feature, sum(GPitching) AS s, sum(GPitching * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 24 AS position, 'SHO' AS feature, sum(SHO) AS s, sum(SHO * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 25 AS position, 'SV' AS feature, sum(SV) AS s, sum(SV * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 26 AS position, 'IPOuts' AS feature, sum(IPOuts) AS s, sum(IPOuts * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 27 AS position, 'HA' AS feature, sum(HA) AS s, sum(HA * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 28 AS position, 'ER' AS feature, sum(ER) AS s, sum(ER * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 29 AS position, 'HRA' AS feature, sum(HRA) AS s, sum(HRA * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 30 AS position, 'BB' AS feature, sum(BB) AS s, sum(BB * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 31 AS position, 'SOF' AS feature, sum(SOF) AS s, sum(SOF * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 32 AS position, 'BFP' AS feature, sum(BFP) AS s, sum(BFP * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared UNION ALL SELECT 33 AS position, 'debut' AS feature, sum(debut) AS s, sum(debut * label) AS o1, count(*) AS n, sum(label) AS n1 FROM prepared),
scores AS (
  SELECT position, feature,
    CASE WHEN s = 0 THEN NULL ELSE
      ((s - o1) - (n - n1) / n * s) ^ 2 / ((n - n1) / n * s) + (o1 - n1 / n * s) ^ 2 / (n1 / n * s)
    END AS score
  FROM sums)
SELECT position, feature, score FROM scores
