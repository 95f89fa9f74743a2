-- per purchased portfolio, the defects of its frozen positions
WITH r AS (
    SELECT portfolio_id, count(*) AS rows,
           count(*) FILTER (WHERE price IS NULL) AS unpriced,
           count(DISTINCT leftover_cash) AS cash_values
    FROM portfolio_holdings GROUP BY 1
),
dr AS (SELECT portfolio_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM portfolio_holdings) GROUP BY 1),
t AS (SELECT DISTINCT portfolio_id, ticker FROM portfolio_holdings),
u AS (SELECT portfolio_id, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_security d WHERE d.ticker = t.ticker)) AS unknown_tickers,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_security_snapshot s WHERE s.ticker = t.ticker)) AS no_snapshot
      FROM t GROUP BY 1)
SELECT r.portfolio_id, r.rows, r.rows - dr.distinct_rows AS repeated_rows, r.cash_values, r.unpriced,
       u.unknown_tickers, u.no_snapshot,
       EXISTS (SELECT 1 FROM portfolio_mandates m WHERE m.portfolio_id = r.portfolio_id) AS known_mandate,
       (r.rows - dr.distinct_rows = 0 AND r.cash_values = 1 AND r.unpriced = 0 AND u.unknown_tickers = 0
        AND EXISTS (SELECT 1 FROM portfolio_mandates m WHERE m.portfolio_id = r.portfolio_id)) AS ok
FROM r JOIN dr USING (portfolio_id) JOIN u USING (portfolio_id)
