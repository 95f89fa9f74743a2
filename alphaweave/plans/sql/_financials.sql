fin_raw AS (
    SELECT ticker, fiscal_year, period_end,
           CASE WHEN CAST(COLUMNS(* EXCLUDE (ticker, fiscal_year, period_end)) AS VARCHAR) IN ('nan', '-nan')
                THEN NULL ELSE COLUMNS(* EXCLUDE (ticker, fiscal_year, period_end)) END
    FROM fact_annual_financials
),
fin_distinct AS (SELECT DISTINCT * FROM fin_raw),
fin AS (
    SELECT * FROM fin_distinct
    WHERE (ticker, fiscal_year) IN (
        SELECT (ticker, fiscal_year) FROM fin_distinct GROUP BY ticker, fiscal_year HAVING count(*) = 1)
)
