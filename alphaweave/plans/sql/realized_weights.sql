-- realised weight of every purchased position
WITH @@_held@@,
d AS (SELECT *, shares * price AS dollar_amount FROM held)
SELECT d.portfolio_id, d.ticker, d.shares, d.price, d.target_weight, d.dollar_amount,
       d.dollar_amount / (coalesce(sum(d.dollar_amount) OVER (PARTITION BY d.portfolio_id), 0) + c.cash) AS weight
FROM d JOIN cash c USING (portfolio_id)
