-- daily closes before and after the late delivery, where they differ
WITH feed AS (
    SELECT *, false AS late FROM price_ticks UNION ALL SELECT *, true FROM price_ticks_late
),
sides AS (SELECT false AS after UNION ALL SELECT true),
ticks AS (
    SELECT s.after, f.tick_id, arg_min(f, (f.ingested_at, f.ts, f.price)) AS t
    FROM feed f JOIN sides s ON s.after OR NOT f.late GROUP BY 1, 2
),
bars AS (
    SELECT after, t.ticker AS ticker, CAST(timezone('UTC', t.ts) AS DATE) AS trade_day,
           arg_min(t.price, (t.ts, tick_id)) AS o, max(t.price) AS h, min(t.price) AS l,
           arg_max(t.price, (t.ts, tick_id)) AS c, max(t.ts) AS at, count(*) AS n, sum(t.size) AS v
    FROM ticks
    WHERE t.ticker IN (SELECT ticker FROM dim_security) AND t.price > 0
      AND CAST(t.price AS VARCHAR) NOT IN ('nan', '-nan')
    GROUP BY 1, 2, 3
)
SELECT ticker, trade_day, b.c AS close_before, a.c AS close_after, b.n AS ticks_before, a.n AS ticks_after
FROM (SELECT * FROM bars WHERE NOT after) b FULL JOIN (SELECT * FROM bars WHERE after) a USING (ticker, trade_day)
WHERE (b.o, b.h, b.l, b.c, b.at, b.n, b.v) IS DISTINCT FROM (a.o, a.h, a.l, a.c, a.at, a.n, a.v)
