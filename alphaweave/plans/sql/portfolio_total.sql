-- per portfolio, money invested at purchase, cash left and the total
WITH held AS (SELECT DISTINCT * FROM portfolio_holdings WHERE source = 'recommendation')
SELECT portfolio_id, count(*) AS positions, sum(shares * price) AS invested,
       max(leftover_cash) AS leftover_cash,
       coalesce(sum(shares * price), 0) + max(leftover_cash) AS total,
       count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM held GROUP BY 1
