SELECT playerID, yearID, inducted FROM nominations WHERE category = 'Player'
