snap AS (
    SELECT ticker, market_cap, trading_days, date_from, date_to,
           CASE WHEN CAST(COLUMNS(* EXCLUDE (ticker, market_cap, trading_days, date_from, date_to)) AS VARCHAR) IN ('nan', '-nan')
                THEN NULL ELSE COLUMNS(* EXCLUDE (ticker, market_cap, trading_days, date_from, date_to)) END
    FROM fact_security_snapshot
),
sm AS (
    SELECT d.ticker, d.sector, d.industry, d.market_index, s.* EXCLUDE (ticker)
    FROM dim_security d JOIN snap s ON d.ticker = s.ticker
)
