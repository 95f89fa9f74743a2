-- year-on-year growth of revenue, net income and diluted EPS
WITH @@_financials@@,
l AS (
    SELECT ticker, fiscal_year, revenue, net_income, eps_diluted,
           lag(fiscal_year) OVER w AS py, lag(revenue) OVER w AS pr,
           lag(net_income) OVER w AS pn, lag(eps_diluted) OVER w AS pe,
           row_number() OVER w AS years_on_record
    FROM fin WINDOW w AS (PARTITION BY ticker ORDER BY fiscal_year)
)
SELECT ticker, fiscal_year, revenue,
       CASE WHEN py = fiscal_year - 1 AND pr > 0 AND revenue IS NOT NULL THEN revenue / pr - 1 END AS revenue_growth,
       CASE WHEN py = fiscal_year - 1 AND pn > 0 AND net_income IS NOT NULL THEN net_income / pn - 1 END AS net_income_growth,
       CASE WHEN py = fiscal_year - 1 AND pe > 0 AND eps_diluted IS NOT NULL THEN eps_diluted / pe - 1 END AS eps_growth,
       years_on_record
FROM l
