-- yearly statements stated more than once, and the figures that differ
SELECT ticker, fiscal_year, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_annual_financials x
                              WHERE x.ticker = f.ticker AND x.fiscal_year = f.fiscal_year)) AS versions,
       list_filter([
        CASE WHEN count(DISTINCT book_equity) > 1 OR (count(book_equity) > 0 AND count(book_equity) < count(*)) THEN 'book_equity' END,
        CASE WHEN count(DISTINCT capex) > 1 OR (count(capex) > 0 AND count(capex) < count(*)) THEN 'capex' END,
        CASE WHEN count(DISTINCT cash) > 1 OR (count(cash) > 0 AND count(cash) < count(*)) THEN 'cash' END,
        CASE WHEN count(DISTINCT current_assets) > 1 OR (count(current_assets) > 0 AND count(current_assets) < count(*)) THEN 'current_assets' END,
        CASE WHEN count(DISTINCT current_liabilities) > 1 OR (count(current_liabilities) > 0 AND count(current_liabilities) < count(*)) THEN 'current_liabilities' END,
        CASE WHEN count(DISTINCT ebit) > 1 OR (count(ebit) > 0 AND count(ebit) < count(*)) THEN 'ebit' END,
        CASE WHEN count(DISTINCT ebitda) > 1 OR (count(ebitda) > 0 AND count(ebitda) < count(*)) THEN 'ebitda' END,
        CASE WHEN count(DISTINCT eps_basic) > 1 OR (count(eps_basic) > 0 AND count(eps_basic) < count(*)) THEN 'eps_basic' END,
        CASE WHEN count(DISTINCT eps_diluted) > 1 OR (count(eps_diluted) > 0 AND count(eps_diluted) < count(*)) THEN 'eps_diluted' END,
        CASE WHEN count(DISTINCT free_cash_flow) > 1 OR (count(free_cash_flow) > 0 AND count(free_cash_flow) < count(*)) THEN 'free_cash_flow' END,
        CASE WHEN count(DISTINCT gross_profit) > 1 OR (count(gross_profit) > 0 AND count(gross_profit) < count(*)) THEN 'gross_profit' END,
        CASE WHEN count(DISTINCT net_debt) > 1 OR (count(net_debt) > 0 AND count(net_debt) < count(*)) THEN 'net_debt' END,
        CASE WHEN count(DISTINCT net_income) > 1 OR (count(net_income) > 0 AND count(net_income) < count(*)) THEN 'net_income' END,
        CASE WHEN count(DISTINCT operating_cash_flow) > 1 OR (count(operating_cash_flow) > 0 AND count(operating_cash_flow) < count(*)) THEN 'operating_cash_flow' END,
        CASE WHEN count(DISTINCT operating_income) > 1 OR (count(operating_income) > 0 AND count(operating_income) < count(*)) THEN 'operating_income' END,
        CASE WHEN count(DISTINCT period_end) > 1 OR (count(period_end) > 0 AND count(period_end) < count(*)) THEN 'period_end' END,
        CASE WHEN count(DISTINCT revenue) > 1 OR (count(revenue) > 0 AND count(revenue) < count(*)) THEN 'revenue' END,
        CASE WHEN count(DISTINCT total_assets) > 1 OR (count(total_assets) > 0 AND count(total_assets) < count(*)) THEN 'total_assets' END,
        CASE WHEN count(DISTINCT total_debt) > 1 OR (count(total_debt) > 0 AND count(total_debt) < count(*)) THEN 'total_debt' END
       ], lambda x: x IS NOT NULL) AS differing_columns
FROM fact_annual_financials f
GROUP BY ticker, fiscal_year
HAVING count(*) > 1
