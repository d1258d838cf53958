SELECT playerID, inducted, CAST(count(*) AS BIGINT) AS rows
FROM nominations WHERE category = 'Player' GROUP BY playerID, inducted
