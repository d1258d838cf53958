WITH counts AS (SELECT playerID, count(*) AS rows FROM fielding WHERE playerID IS NOT NULL GROUP BY playerID),
total AS (SELECT count(*) AS n FROM fielding),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, playerID) AS INTEGER) AS rank, playerID,
                  CAST(rows AS BIGINT) AS rows FROM counts)
SELECT rank, playerID, rows, rows / (SELECT n FROM total) AS share FROM ranked WHERE rank <= 10
