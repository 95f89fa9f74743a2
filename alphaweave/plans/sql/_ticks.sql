tick_rows AS (
    SELECT tick_id, ticker, ts,
           CASE WHEN CAST(price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE price END AS price,
           size, venue, ingested_at
    FROM price_ticks
),
tick_best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY ingested_at, ts,
                   price ASC NULLS LAST, size ASC NULLS LAST, venue ASC NULLS LAST,
                   ticker ASC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY tick_id) AS deliveries,
               min(ingested_at) OVER (PARTITION BY tick_id) AS first_ingested_at
        FROM tick_rows) WHERE rn = 1
),
resolved AS (
    SELECT b.*, CASE WHEN b.ticker IS NULL THEN 'null_ticker'
                     WHEN NOT EXISTS (SELECT 1 FROM dim_security d WHERE d.ticker = b.ticker) THEN 'unknown_ticker'
                     WHEN b.price IS NULL OR b.price <= 0 THEN 'bad_price' END AS reason,
           CAST(timezone('UTC', b.ts) AS DATE) AS trade_day
    FROM tick_best b
),
valid AS (SELECT tick_id, ticker, ts, price, size, venue, trade_day FROM resolved WHERE reason IS NULL),
last_trade AS (
    SELECT ticker, price AS last_price, ts AS last_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) AS rn FROM valid)
    WHERE rn = 1
)
