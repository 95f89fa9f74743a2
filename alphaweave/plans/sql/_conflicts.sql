cov_clean AS (
    SELECT ticker_a, ticker_b,
           CASE WHEN CAST(correlation AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE correlation END AS corr,
           CASE WHEN CAST(covariance_annual AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE covariance_annual END AS cov
    FROM fact_return_covariance
),
conflicts AS (
    SELECT least(ticker_a, ticker_b) AS ticker_lo, greatest(ticker_a, ticker_b) AS ticker_hi,
           count(*) AS rows,
           bool_or(ticker_a < ticker_b) AND bool_or(ticker_a > ticker_b) AS both_directions,
           min(corr) AS correlation_min, max(corr) AS correlation_max,
           min(cov) AS covariance_min, max(cov) AS covariance_max
    FROM cov_clean
    GROUP BY 1, 2
    HAVING count(DISTINCT (coalesce(CAST(corr AS VARCHAR), '~'), coalesce(CAST(cov AS VARCHAR), '~'))) > 1
)
