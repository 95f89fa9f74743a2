-- the 40 best value scores at or above 0.5
WITH @@_scored@@
SELECT ticker, sector, value_score,
       CAST(row_number() OVER (ORDER BY value_score DESC, ticker ASC) AS INTEGER) AS rank
FROM scored WHERE value_score >= 0.5
ORDER BY value_score DESC, ticker ASC LIMIT 40
