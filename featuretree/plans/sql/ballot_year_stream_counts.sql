SELECT yearID, CAST(count(*) AS BIGINT) AS ballot_rows,
       CAST(count(*) FILTER (WHERE inducted = 'Y') AS BIGINT) AS elected_rows,
       CAST(count(DISTINCT playerID) AS BIGINT) AS nominees
FROM nominations WHERE category = 'Player' GROUP BY yearID
