-- pairwise return statistics within each index universe, pair by pair and day by day
WITH @@_ticks@@, @@_bars@@, @@_returns@@,
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n, covar_samp(x.r, y.r) AS c,
           stddev_samp(x.r) * stddev_samp(y.r) AS s, a.sector AS sector_a, b.sector AS sector_b
    FROM dim_security a JOIN dim_security b ON a.market_index = b.market_index AND a.ticker <= b.ticker
    JOIN returns x ON x.ticker = a.ticker
    JOIN returns y ON y.ticker = b.ticker AND y.trade_day = x.trade_day AND y.since = x.since
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, c / nullif(s, 0) AS correlation, c AS covariance_daily,
       252 * c AS covariance_annual, n AS common_trading_days, sector_a, sector_b
FROM pairs WHERE n >= 2
