-- each security's single-version yearly statements with its sector
WITH @@_financials@@
SELECT f.ticker, d.sector, f.fiscal_year, f.period_end, f.revenue, f.operating_income,
       f.net_income, f.eps_diluted, f.book_equity, f.free_cash_flow, f.net_debt
FROM fin f JOIN dim_security d ON f.ticker = d.ticker
