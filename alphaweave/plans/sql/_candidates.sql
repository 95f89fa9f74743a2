candidates AS (
    SELECT s.portfolio_id, s.ticker, s.sector, sc.annualised_return,
           CASE WHEN sc.eps_ttm > 0 THEN sc.pe_ratio_ttm * sc.eps_ttm END AS price,
           m.max_position_weight * m.budget AS cap, s.value_score
    FROM shortlists s
    JOIN mandates m ON s.portfolio_id = m.portfolio_id
    JOIN scored sc ON sc.ticker = s.ticker
    WHERE sc.eps_ttm > 0 AND sc.pe_ratio_ttm IS NOT NULL
      AND sc.pe_ratio_ttm * sc.eps_ttm <= m.max_position_weight * m.budget
)
