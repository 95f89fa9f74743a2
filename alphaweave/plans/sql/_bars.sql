bars AS (
    SELECT ticker, trade_day,
           arg_min(price, (ts, tick_id)) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           arg_max(price, (ts, tick_id)) AS close_price,
           arg_max(ts, (ts, tick_id)) AS close_ts,
           count(*) AS ticks, CAST(sum(size) AS BIGINT) AS volume
    FROM valid GROUP BY 1, 2
)
