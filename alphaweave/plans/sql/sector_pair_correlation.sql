-- average correlation between and within sectors
WITH @@_pairs@@
SELECT least(da.sector, db.sector) AS sector_1, greatest(da.sector, db.sector) AS sector_2,
       count(*) AS pairs, avg(p.correlation) AS avg_correlation,
       avg(abs(p.correlation)) AS avg_abs_correlation
FROM pair_corr p
JOIN dim_security da ON p.ticker_a = da.ticker
JOIN dim_security db ON p.ticker_b = db.ticker
WHERE p.correlation IS NOT NULL AND da.sector IS NOT NULL AND db.sector IS NOT NULL
GROUP BY 1, 2
