-- recommended holdings that cannot be re-priced
WITH held AS (SELECT DISTINCT portfolio_id, ticker FROM portfolio_holdings WHERE source = 'recommendation'),
p AS (
    SELECT ticker, CASE WHEN CAST(eps_ttm AS VARCHAR) NOT IN ('nan', '-nan') AND eps_ttm > 0
                         AND CAST(pe_ratio_ttm AS VARCHAR) NOT IN ('nan', '-nan')
                        THEN pe_ratio_ttm * eps_ttm END AS implied
    FROM fact_security_snapshot
)
SELECT h.portfolio_id, h.ticker, CASE WHEN p.ticker IS NULL THEN 'no_snapshot' ELSE 'no_price' END AS reason
FROM held h LEFT JOIN p ON p.ticker = h.ticker
WHERE p.implied IS NULL
