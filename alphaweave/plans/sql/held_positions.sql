-- per security, the portfolios holding it and the amounts held
WITH h AS (SELECT DISTINCT * FROM portfolio_holdings WHERE source = 'recommendation')
SELECT h.ticker, d.sector, count(DISTINCT h.portfolio_id) AS portfolios,
       CAST(sum(h.shares) AS BIGINT) AS shares, sum(h.shares * h.price) AS cost
FROM h JOIN dim_security d ON h.ticker = d.ticker
GROUP BY h.ticker, d.sector
