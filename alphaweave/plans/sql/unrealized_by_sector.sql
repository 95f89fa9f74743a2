-- cost versus current market value and return per sector
WITH @@_held@@, @@_ticks@@,
j AS (
    SELECT h.*, l.last_price, d.sector FROM held h
    JOIN last_trade l ON l.ticker = h.ticker
    LEFT JOIN dim_security d ON d.ticker = h.ticker
    WHERE h.price IS NOT NULL
)
SELECT sector, count(*) AS positions, sum(shares * price) AS cost, sum(shares * last_price) AS value,
       CASE WHEN sum(shares * price) <> 0 THEN sum(shares * last_price) / sum(shares * price) - 1 END AS unrealized_return
FROM j GROUP BY 1
