WITH votes AS (
  SELECT * FROM nominations WHERE category = 'Player' AND playerID IS NOT NULL), ballot AS (
  SELECT playerID, yearID, max(CASE WHEN inducted = 'Y' THEN 1 ELSE 0 END) AS elected FROM votes GROUP BY ALL), earlier AS (
  SELECT b.playerID, b.yearID, CAST(count(DISTINCT v.yearID) AS BIGINT) AS earlier_ballots,
         max(CASE WHEN v.ballots <> 0 THEN v.votes / v.ballots END) AS best_earlier_share
  FROM ballot b LEFT JOIN votes v ON v.playerID = b.playerID AND v.yearID < b.yearID GROUP BY ALL), batting_before AS (
  SELECT b.playerID, b.yearID, CAST(count(DISTINCT s.yearID) AS BIGINT) AS yearsActiveBatting, max(s.yearID) AS last_batting,
         CAST(sum(s.G) AS BIGINT) AS GBatting,
         CAST(sum(s.AB) AS BIGINT) AS AB,
         CAST(sum(s.R) AS BIGINT) AS R,
         CAST(sum(s.H) AS BIGINT) AS H,
         CAST(sum(s.X2B) AS BIGINT) AS X2B,
         CAST(sum(s.X3B) AS BIGINT) AS X3B,
         CAST(sum(s.HR) AS BIGINT) AS HR,
         CAST(sum(s.RBI) AS BIGINT) AS RBI,
         CAST(sum(s.SO) AS BIGINT) AS SO
  FROM ballot b JOIN (SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting UNION ALL SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting_post) s ON s.playerID = b.playerID AND s.yearID < b.yearID
  GROUP BY b.playerID, b.yearID), fielding_before AS (
  SELECT b.playerID, b.yearID, CAST(count(DISTINCT s.yearID) AS BIGINT) AS yearsActiveFielding, max(s.yearID) AS last_fielding,
         CAST(sum(s.G) AS BIGINT) AS GFielding,
         CAST(sum(s.PO) AS BIGINT) AS PO,
         CAST(sum(s.A) AS BIGINT) AS A,
         CAST(sum(s.E) AS BIGINT) AS E,
         CAST(sum(s.DP) AS BIGINT) AS DP,
         CAST(sum(s.PB) AS BIGINT) AS PB,
         CAST(sum(s.SB) AS BIGINT) AS SB,
         CAST(sum(s.CS) AS BIGINT) AS CS
  FROM ballot b JOIN (SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_of_split UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_post) s ON s.playerID = b.playerID AND s.yearID < b.yearID
  GROUP BY b.playerID, b.yearID), pitching_before AS (
  SELECT b.playerID, b.yearID, CAST(count(DISTINCT s.yearID) AS BIGINT) AS yearsActivePitching, max(s.yearID) AS last_pitching,
         CAST(sum(s.W) AS BIGINT) AS W,
         CAST(sum(s.L) AS BIGINT) AS L,
         CAST(sum(s.G) AS BIGINT) AS GPitching,
         CAST(sum(s.SHO) AS BIGINT) AS SHO,
         CAST(sum(s.SV) AS BIGINT) AS SV,
         CAST(sum(s.IPOuts) AS BIGINT) AS IPOuts,
         CAST(sum(s.H) AS BIGINT) AS HA,
         CAST(sum(s.ER) AS BIGINT) AS ER,
         CAST(sum(s.HR) AS BIGINT) AS HRA,
         CAST(sum(s.BB) AS BIGINT) AS BB,
         CAST(sum(s.SO) AS BIGINT) AS SOF,
         CAST(sum(s.BFP) AS BIGINT) AS BFP
  FROM ballot b JOIN (SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching UNION ALL SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching_post) s ON s.playerID = b.playerID AND s.yearID < b.yearID
  GROUP BY b.playerID, b.yearID)
SELECT b.playerID, b.yearID, yearsActiveBatting, GBatting, AB, R, H, X2B, X3B, HR, RBI, SO, yearsActiveFielding, GFielding, PO, A, E, DP, PB, SB, CS, yearsActivePitching, W, L, GPitching, SHO, SV, IPOuts, HA, ER, HRA, BB, SOF, BFP, p.debut, earlier_ballots, best_earlier_share,
       b.yearID - greatest(last_batting, last_fielding, last_pitching) AS years_since_played, elected
FROM ballot b JOIN earlier USING (playerID, yearID) LEFT JOIN batting_before USING (playerID, yearID)
LEFT JOIN fielding_before USING (playerID, yearID) LEFT JOIN pitching_before USING (playerID, yearID)
LEFT JOIN people p ON p.playerID = b.playerID
