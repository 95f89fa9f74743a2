-- value shortlist within each industry
WITH @@_scored@@,
r AS (
    SELECT industry, ticker, sector, value_score,
           row_number() OVER (PARTITION BY industry ORDER BY value_score DESC, ticker ASC) AS rank
    FROM scored WHERE industry IS NOT NULL AND value_score >= 0.5
)
SELECT industry, ticker, sector, value_score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 40
