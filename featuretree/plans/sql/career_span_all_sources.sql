SELECT playerID, CAST(count(DISTINCT yearID) AS BIGINT) AS years_active,
       min(yearID) AS first_year, max(yearID) AS last_year
FROM (SELECT playerID, yearID FROM batting UNION ALL SELECT playerID, yearID FROM batting_post
      UNION ALL SELECT playerID, yearID FROM fielding UNION ALL SELECT playerID, yearID FROM fielding_of_split
      UNION ALL SELECT playerID, yearID FROM fielding_post UNION ALL SELECT playerID, yearID FROM pitching
      UNION ALL SELECT playerID, yearID FROM pitching_post)
GROUP BY playerID
