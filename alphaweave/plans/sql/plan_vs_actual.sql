-- planned versus current weight and each position's return
WITH @@_held@@, @@_ticks@@,
j AS (
    SELECT h.*, coalesce(l.last_price, h.price) AS lp FROM held h LEFT JOIN last_trade l ON l.ticker = h.ticker
),
k AS (
    SELECT j.*, j.shares * j.lp AS cv, j.shares * j.price AS cost, c.cash FROM j JOIN cash c USING (portfolio_id)
),
w AS (
    SELECT *, cv / (coalesce(sum(cv) OVER (PARTITION BY portfolio_id), 0) + cash) AS current_weight,
              cost / (coalesce(sum(cost) OVER (PARTITION BY portfolio_id), 0) + cash) AS purchase_weight
    FROM k
)
SELECT portfolio_id, ticker, target_weight, purchase_weight, current_weight,
       current_weight - target_weight AS drift,
       CASE WHEN price IS NOT NULL AND price <> 0 THEN lp / price - 1 END AS unrealized_return
FROM w
