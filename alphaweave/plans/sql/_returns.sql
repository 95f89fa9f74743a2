returns AS (
    SELECT * FROM (
        SELECT ticker, trade_day, lag(trade_day) OVER w AS since,
               close_price / lag(close_price) OVER w - 1 AS r
        FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_day))
    WHERE since IS NOT NULL
)
