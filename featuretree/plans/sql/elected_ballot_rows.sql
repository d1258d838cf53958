SELECT playerID, inducted FROM nominations WHERE category = 'Player' AND inducted = 'Y'
