cov_rows AS (
    SELECT ticker_a, ticker_b,
           CASE WHEN CAST(correlation AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE correlation END AS correlation,
           CASE WHEN CAST(covariance_daily AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE covariance_daily END AS covariance_daily,
           CASE WHEN CAST(covariance_annual AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE covariance_annual END AS covariance_annual,
           common_trading_days
    FROM fact_return_covariance
),
directed AS (
    SELECT ticker_a AS x, ticker_b AS y, 0 AS prio, correlation, covariance_daily, covariance_annual, common_trading_days FROM cov_rows
    UNION ALL
    SELECT ticker_b, ticker_a, 1, correlation, covariance_daily, covariance_annual, common_trading_days FROM cov_rows
),
sym AS (
    SELECT x AS ticker_a, y AS ticker_b, correlation, covariance_daily, covariance_annual, common_trading_days
    FROM (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY prio,
                 covariance_annual ASC NULLS LAST, correlation ASC NULLS LAST,
                 covariance_daily ASC NULLS LAST, common_trading_days ASC NULLS LAST) AS rn
          FROM directed)
    WHERE rn = 1
),
pair_corr AS (
    SELECT ticker_a, ticker_b, correlation FROM sym WHERE ticker_a < ticker_b
),
pair_mean AS (
    SELECT s.ticker_a AS x, s.ticker_b AS y,
           CASE WHEN s.covariance_annual IS NOT NULL AND t.covariance_annual IS NOT NULL
                THEN (s.covariance_annual + t.covariance_annual) / 2
                ELSE coalesce(s.covariance_annual, t.covariance_annual) END AS c
    FROM sym s JOIN sym t ON s.ticker_a = t.ticker_b AND s.ticker_b = t.ticker_a
)
