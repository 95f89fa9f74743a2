-- per index universe, how complete the pairwise covariance table is
WITH members AS (
    SELECT DISTINCT ticker, market_index FROM dim_security WHERE market_index IS NOT NULL
),
sizes AS (SELECT market_index, count(*) AS m FROM members GROUP BY 1),
keys AS (
    SELECT DISTINCT least(ticker_a, ticker_b) AS lo, greatest(ticker_a, ticker_b) AS hi
    FROM fact_return_covariance
),
inside AS (
    SELECT k.lo, k.hi, a.market_index
    FROM keys k JOIN members a ON k.lo = a.ticker JOIN members b ON k.hi = b.ticker
    WHERE a.market_index = b.market_index
),
present AS (SELECT market_index, count(*) AS p FROM inside GROUP BY 1),
linked AS (
    SELECT market_index, count(DISTINCT t) AS l FROM (
        SELECT market_index, lo AS t FROM inside WHERE lo <> hi
        UNION ALL SELECT market_index, hi FROM inside WHERE lo <> hi) GROUP BY 1
)
SELECT s.market_index, s.m AS members, CAST(s.m * (s.m + 1) / 2 AS BIGINT) AS expected_pairs,
       coalesce(p.p, 0) AS present_pairs,
       CAST(s.m * (s.m + 1) / 2 AS BIGINT) - coalesce(p.p, 0) AS missing_pairs,
       s.m - coalesce(l.l, 0) AS members_without_pairs
FROM sizes s LEFT JOIN present p USING (market_index) LEFT JOIN linked l USING (market_index)
