SELECT 'pitching' AS source, playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching
UNION ALL
SELECT 'pitching_post' AS source, playerID, yearID, W, L, G, SHO, SV, IPOuts, H, ER, HR, BB, SO, BFP FROM pitching_post
