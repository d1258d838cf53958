WITH player_rows AS (SELECT playerID, inducted FROM nominations WHERE category = 'Player')
SELECT DISTINCT playerID, inducted FROM player_rows
WHERE playerID IS NOT NULL
  AND playerID NOT IN (SELECT playerID FROM player_rows WHERE inducted = 'Y' AND playerID IS NOT NULL)
