WITH bat AS (
  SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS yearsActiveBatting, CAST(sum(G) AS BIGINT) AS GBatting,
         CAST(sum(AB) AS BIGINT) AS AB, CAST(sum(R) AS BIGINT) AS R, CAST(sum(H) AS BIGINT) AS H, CAST(sum(X2B) AS BIGINT) AS X2B, CAST(sum(X3B) AS BIGINT) AS X3B, CAST(sum(HR) AS BIGINT) AS HR, CAST(sum(RBI) AS BIGINT) AS RBI, CAST(sum(SO) AS BIGINT) AS SO
  FROM (SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting UNION ALL SELECT playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting_post)
  GROUP BY playerID)
SELECT * FROM bat
