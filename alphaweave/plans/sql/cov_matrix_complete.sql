-- per mandate, the full square covariance matrix of its shortlist
WITH @@_scored@@, @@_mandates@@, @@_pairs@@
SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b, s.covariance_annual,
       s.covariance_annual IS NOT NULL AS present
FROM shortlists a
JOIN shortlists b ON a.portfolio_id = b.portfolio_id
LEFT JOIN sym s ON s.ticker_a = a.ticker AND s.ticker_b = b.ticker
