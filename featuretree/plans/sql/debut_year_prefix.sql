SELECT playerID, debut, CAST(trim(substr(CASE WHEN debut IS NULL OR debut = '' THEN '0' ELSE debut END, 1, 4)) AS DOUBLE) AS debut_year FROM people
