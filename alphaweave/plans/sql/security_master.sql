-- dim_security joined one-to-one with its snapshot, NaN read as null
WITH snap AS (
    SELECT ticker, market_cap, trading_days, date_from, date_to,
           CASE WHEN CAST(COLUMNS(* EXCLUDE (ticker, market_cap, trading_days, date_from, date_to)) AS VARCHAR) IN ('nan', '-nan')
                THEN NULL ELSE COLUMNS(* EXCLUDE (ticker, market_cap, trading_days, date_from, date_to)) END
    FROM fact_security_snapshot
)
SELECT d.ticker, d.company_name, d.sector, d.industry, d.country, d.currency,
       d.exchange, d.market_index,
       s.annualised_return, s.annualised_volatility, s.sharpe_ratio, s.max_drawdown,
       s.market_cap, s.beta, s.pe_ratio_ttm, s.pe_ratio_forward, s.price_to_book,
       s.dividend_yield, s.eps_ttm, s.return_on_equity, s.debt_to_equity, s.ev_ebitda,
       s.trading_days, s.date_from, s.date_to, s.return_on_assets, s.operating_margin,
       s.profit_margin, s.gross_margin, s.revenue_growth_yoy, s.earnings_growth_yoy,
       s.current_ratio, s.enterprise_value
FROM dim_security d JOIN snap s ON d.ticker = s.ticker
