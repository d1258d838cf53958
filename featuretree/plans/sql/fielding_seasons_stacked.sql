SELECT 'fielding' AS source, playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding
UNION ALL
SELECT 'fielding_of_split' AS source, playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_of_split
UNION ALL
SELECT 'fielding_post' AS source, playerID, yearID, G, PO, A, E, DP, PB, SB, CS FROM fielding_post
