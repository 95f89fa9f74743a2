-- every planned position valued at the last trade at or before 2026-09-30 20:00 UTC
WITH @@_held@@, @@_ticks@@,
asof_trade AS (
    SELECT ticker, price, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) AS rn
        FROM valid WHERE ts <= TIMESTAMPTZ '2026-09-30 20:00:00+00') WHERE rn = 1
)
SELECT h.portfolio_id, h.ticker, h.shares, a.price AS price_as_of, a.ts AS price_ts,
       h.shares * a.price AS dollar_amount
FROM held h LEFT JOIN asof_trade a ON a.ticker = h.ticker
