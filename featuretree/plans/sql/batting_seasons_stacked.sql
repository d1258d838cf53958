SELECT 'batting' AS source, playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting
UNION ALL
SELECT 'batting_post' AS source, playerID, yearID, G, AB, R, H, X2B, X3B, HR, RBI, SO FROM batting_post
