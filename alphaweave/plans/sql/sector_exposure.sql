-- per portfolio and sector, planned weight and positions
WITH held AS (SELECT DISTINCT * FROM portfolio_holdings WHERE source = 'recommendation')
SELECT h.portfolio_id, d.sector, count(*) AS positions, sum(h.target_weight) AS target_weight,
       sum(h.shares * h.price) AS cost
FROM held h LEFT JOIN dim_security d ON d.ticker = h.ticker
GROUP BY 1, 2
