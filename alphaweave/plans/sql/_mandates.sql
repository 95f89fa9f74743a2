mandates AS (
    SELECT portfolio_id, market_index,
           coalesce((CASE WHEN CAST(budget AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE budget END), 1000.0) AS budget,
           coalesce(top_n, 40) AS top_n,
           coalesce((CASE WHEN CAST(min_score AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE min_score END), 0.5) AS min_score,
           coalesce((CASE WHEN CAST(correlation_threshold AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE correlation_threshold END), 0.5) AS correlation_threshold,
           coalesce((CASE WHEN CAST(max_position_weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE max_position_weight END), 0.10) AS max_position_weight,
           coalesce((CASE WHEN CAST(max_sector_weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE max_sector_weight END), 0.25) AS max_sector_weight,
           coalesce((CASE WHEN CAST(risk_free_rate AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE risk_free_rate END), 0.02) AS risk_free_rate
    FROM portfolio_mandates
),
shortlists AS (
    SELECT portfolio_id, ticker, sector, value_score, CAST(rank AS INTEGER) AS rank FROM (
        SELECT m.portfolio_id, s.ticker, s.sector, s.value_score, m.top_n,
               row_number() OVER (PARTITION BY m.portfolio_id ORDER BY s.value_score DESC, s.ticker ASC) AS rank
        FROM mandates m JOIN scored s
          ON (m.market_index IS NULL OR s.market_index = m.market_index)
         AND s.value_score >= m.min_score
    ) WHERE rank <= top_n
)
