-- per mandate, covariance rows with both ends on its shortlist
WITH @@_scored@@, @@_mandates@@
SELECT a.portfolio_id, c.ticker_a, c.ticker_b,
       CASE WHEN CAST(c.correlation AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.correlation END AS correlation,
       CASE WHEN CAST(c.covariance_annual AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.covariance_annual END AS covariance_annual
FROM fact_return_covariance c
JOIN shortlists a ON c.ticker_a = a.ticker
JOIN shortlists b ON c.ticker_b = b.ticker AND a.portfolio_id = b.portfolio_id
