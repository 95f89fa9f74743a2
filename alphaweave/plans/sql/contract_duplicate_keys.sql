-- keys held by more than one row, with distinct full-row versions
WITH r AS (
    SELECT 'dim_security' AS table_name, coalesce(ticker, '') AS key_text,
           sum(n) AS rows, count(*) AS versions
    FROM (SELECT *, count(*) AS n FROM dim_security GROUP BY ALL) GROUP BY ticker
    UNION ALL
    SELECT 'fact_security_snapshot', coalesce(ticker, ''), sum(n), count(*)
    FROM (SELECT *, count(*) AS n FROM fact_security_snapshot GROUP BY ALL) GROUP BY ticker
    UNION ALL
    SELECT 'fact_annual_financials', coalesce(ticker, '') || '|' || coalesce(CAST(fiscal_year AS VARCHAR), ''),
           sum(n), count(*)
    FROM (SELECT *, count(*) AS n FROM fact_annual_financials GROUP BY ALL) GROUP BY ticker, fiscal_year
    UNION ALL
    SELECT 'portfolio_mandates', coalesce(CAST(portfolio_id AS VARCHAR), ''), sum(n), count(*)
    FROM (SELECT *, count(*) AS n FROM portfolio_mandates GROUP BY ALL) GROUP BY portfolio_id
)
SELECT table_name, key_text, CAST(rows AS BIGINT) AS rows, versions FROM r WHERE rows >= 2
