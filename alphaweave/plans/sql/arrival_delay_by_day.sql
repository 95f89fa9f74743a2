-- per trade day, redelivered and late ticks and the longest arrival delay
WITH b AS (
    SELECT * FROM (
        SELECT tick_id, ts, ingested_at, count(*) OVER (PARTITION BY tick_id) AS n,
               row_number() OVER (PARTITION BY tick_id ORDER BY ingested_at, ts) AS rn
        FROM price_ticks) WHERE rn = 1
),
t AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS trade_day,
           (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay
    FROM b
)
SELECT trade_day, count(*) AS ticks, sum(n) AS deliveries, count(*) FILTER (WHERE n > 1) AS redelivered,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) > trade_day) AS next_day_arrivals,
       max(delay) AS max_delay_seconds
FROM t GROUP BY 1
