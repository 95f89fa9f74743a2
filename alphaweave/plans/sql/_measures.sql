count(ticker) AS securities,
CAST(sum(market_cap) AS BIGINT) AS total_market_cap,
avg(annualised_return) AS avg_annualised_return,
avg(annualised_volatility) AS avg_volatility,
avg(sharpe_ratio) AS avg_sharpe_ratio,
avg(max_drawdown) AS avg_max_drawdown,
max(sharpe_ratio) AS best_sharpe_ratio,
min(max_drawdown) AS worst_max_drawdown,
avg(beta) AS avg_beta,
median(pe_ratio_ttm) AS median_pe_ttm,
median(ev_ebitda) AS median_ev_ebitda,
avg(dividend_yield) AS avg_dividend_yield,
avg(price_to_book) AS avg_price_to_book,
avg(return_on_equity) AS avg_return_on_equity,
avg(operating_margin) AS avg_operating_margin
