WITH bat AS (
  SELECT playerID, count(DISTINCT yearID) AS yearsActiveBatting,
         sum(G) AS GBatting, sum(AB) AS AB, sum(R) AS R, sum(H) AS H, sum(X2B) AS X2B, sum(X3B) AS X3B, sum(HR) AS HR, sum(RBI) AS RBI, sum(SO) AS SO
  FROM (
    SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM (SELECT DISTINCT * FROM batting)
    UNION ALL SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM (SELECT DISTINCT * FROM batting_post))
  GROUP BY playerID),
fld AS (
  SELECT playerID, count(DISTINCT yearID) AS yearsActiveFielding,
         sum(G) AS GFielding, sum(PO) AS PO, sum(A) AS A, sum(E) AS E, sum(DP) AS DP, sum(PB) AS PB, sum(SB) AS SB, sum(CS) AS CS
  FROM (
    SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM (SELECT DISTINCT * FROM fielding)
    UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM (SELECT DISTINCT * FROM fielding_of_split) s
    WHERE NOT EXISTS (SELECT 1 FROM fielding f WHERE f.playerID = s.playerID AND f.yearID = s.yearID
                      AND f.stint = s.stint AND f.Pos = 'OF')
    UNION ALL SELECT playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM (SELECT DISTINCT * FROM fielding_post))
  GROUP BY playerID),
pit AS (
  SELECT playerID, count(DISTINCT yearID) AS yearsActivePitching,
         sum(W) AS W, sum(L) AS L, sum(G) AS GPitching, sum(SHO) AS SHO, sum(SV) AS SV, sum(IPOuts) AS IPOuts, sum(H) AS HA, sum(ER) AS ER, sum(HR) AS HRA, sum(BB) AS BB, sum(SO) AS SOF, sum(BFP) AS BFP
  FROM (
    SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM (SELECT DISTINCT * FROM pitching)
    UNION ALL SELECT playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM (SELECT DISTINCT * FROM pitching_post))
  GROUP BY playerID),
near AS (
  SELECT lower(regexp_replace(playerID, '^\s+|\s+$', '', 'g')) AS norm, min(playerID) AS matched_id FROM people GROUP BY 1),
ballots AS (
  SELECT coalesce(p.playerID, near.matched_id) AS playerID, upper(regexp_replace(n.inducted, '^\s+|\s+$', '', 'g')) AS inducted
  FROM nominations n LEFT JOIN people p ON p.playerID = n.playerID
  LEFT JOIN near ON near.norm = lower(regexp_replace(n.playerID, '^\s+|\s+$', '', 'g'))
  WHERE n.category = 'Player'),
labels AS (
  SELECT playerID, CASE WHEN bool_or(inducted IS NOT DISTINCT FROM 'Y') THEN 'Y' ELSE 'N' END AS inducted
  FROM ballots WHERE playerID IS NOT NULL GROUP BY playerID),
debuts AS (
  SELECT playerID, regexp_replace(debut, '^\s+|\s+$', '', 'g') AS t FROM people)
SELECT playerID, yearsActiveBatting, GBatting, AB, R, H, X2B, X3B, HR, RBI, SO, yearsActiveFielding, GFielding, PO, A, E, DP, PB, SB, CS, yearsActivePitching, W, L, GPitching, SHO, SV, IPOuts, HA, ER, HRA, BB, SOF, BFP,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN TRY_CAST(substr(t, 1, 10) AS DATE) END AS debut_date, inducted
FROM labels LEFT JOIN bat USING (playerID) LEFT JOIN fld USING (playerID) LEFT JOIN pit USING (playerID)
LEFT JOIN debuts USING (playerID)
