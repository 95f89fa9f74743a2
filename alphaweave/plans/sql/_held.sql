held AS (SELECT DISTINCT * FROM portfolio_holdings WHERE source = 'recommendation'),
cash AS (SELECT portfolio_id, max(leftover_cash) AS cash FROM held GROUP BY 1)
