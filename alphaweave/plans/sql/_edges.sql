edges AS (
    SELECT ticker_a, ticker_b, abs(correlation) AS weight, correlation
    FROM pair_corr WHERE correlation IS NOT NULL AND abs(correlation) > 0.5
),
nodes AS (
    SELECT DISTINCT ticker FROM (
        SELECT ticker_a AS ticker FROM fact_return_covariance WHERE ticker_a <> ticker_b
        UNION ALL SELECT ticker_b FROM fact_return_covariance WHERE ticker_a <> ticker_b)
),
adj AS (
    SELECT ticker_a AS src, ticker_b AS dst, weight, correlation FROM edges
    UNION ALL SELECT ticker_b, ticker_a, weight, correlation FROM edges
),
degree AS (
    SELECT n.ticker, count(a.dst) AS degree FROM nodes n LEFT JOIN adj a ON a.src = n.ticker GROUP BY n.ticker
)
