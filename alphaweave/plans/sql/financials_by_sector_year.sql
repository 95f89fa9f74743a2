-- sector totals of yearly fundamentals
WITH @@_financials@@
SELECT d.sector, f.fiscal_year, count(*) AS companies,
       sum(f.revenue) AS revenue, sum(f.net_income) AS net_income,
       sum(f.free_cash_flow) AS free_cash_flow,
       CASE WHEN sum(CASE WHEN f.net_income IS NOT NULL AND f.revenue IS NOT NULL THEN f.revenue END) <> 0
            THEN sum(CASE WHEN f.net_income IS NOT NULL AND f.revenue IS NOT NULL THEN f.net_income END)
                 / sum(CASE WHEN f.net_income IS NOT NULL AND f.revenue IS NOT NULL THEN f.revenue END) END AS net_margin
FROM fin f JOIN dim_security d ON f.ticker = d.ticker
WHERE d.sector IS NOT NULL
GROUP BY d.sector, f.fiscal_year
