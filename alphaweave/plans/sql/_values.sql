days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
closes AS (
    SELECT ticker, trade_day, price FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, trade_day ORDER BY ts DESC, tick_id DESC) AS rn FROM valid)
    WHERE rn = 1
),
start AS (SELECT portfolio_id, CAST(timezone('UTC', min(as_of_date)) AS DATE) AS s FROM held GROUP BY 1),
rows AS (
    SELECT h.portfolio_id, d.day, h.shares, h.price,
           (SELECT c.price FROM closes c WHERE c.ticker = h.ticker AND c.trade_day <= d.day
            ORDER BY c.trade_day DESC LIMIT 1) AS mark
    FROM held h JOIN start s USING (portfolio_id) JOIN days d ON d.day >= s.s
),
value_by_day AS (
SELECT r.portfolio_id, r.day, coalesce(sum(r.shares * coalesce(r.mark, r.price)), 0) AS invested_value,
       c.cash AS leftover_cash, coalesce(sum(r.shares * coalesce(r.mark, r.price)), 0) + c.cash AS total_value,
       count(r.mark) AS marked
FROM rows r JOIN cash c USING (portfolio_id)
GROUP BY r.portfolio_id, r.day, c.cash
)
