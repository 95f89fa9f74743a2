master AS (
    SELECT d.ticker, d.sector, d.industry, d.market_index,
           (CASE WHEN CAST(s.pe_ratio_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.pe_ratio_ttm END) AS pe_ratio_ttm,
           (CASE WHEN CAST(s.price_to_book AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.price_to_book END) AS price_to_book,
           (CASE WHEN CAST(s.return_on_equity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.return_on_equity END) AS return_on_equity,
           (CASE WHEN CAST(s.eps_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.eps_ttm END) AS eps_ttm,
           (CASE WHEN CAST(s.annualised_return AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.annualised_return END) AS annualised_return
    FROM dim_security d JOIN fact_security_snapshot s ON d.ticker = s.ticker
),
ranked AS (
    SELECT *,
        CASE WHEN pe_ratio_ttm IS NOT NULL AND sector IS NOT NULL THEN
            (rank() OVER (PARTITION BY sector ORDER BY pe_ratio_ttm ASC NULLS LAST)
             + (count(*) OVER (PARTITION BY sector, pe_ratio_ttm) - 1) / 2.0)
            / count(pe_ratio_ttm) OVER (PARTITION BY sector) END AS pe_pct,
        CASE WHEN price_to_book IS NOT NULL AND sector IS NOT NULL THEN
            (rank() OVER (PARTITION BY sector ORDER BY price_to_book ASC NULLS LAST)
             + (count(*) OVER (PARTITION BY sector, price_to_book) - 1) / 2.0)
            / count(price_to_book) OVER (PARTITION BY sector) END AS pb_pct,
        CASE WHEN return_on_equity IS NOT NULL AND sector IS NOT NULL THEN
            (rank() OVER (PARTITION BY sector ORDER BY return_on_equity ASC NULLS LAST)
             + (count(*) OVER (PARTITION BY sector, return_on_equity) - 1) / 2.0)
            / count(return_on_equity) OVER (PARTITION BY sector) END AS roe_pct,
        CASE WHEN sector IS NOT NULL THEN count(*) OVER (PARTITION BY sector) END AS sector_size
    FROM master
),
scores AS (
    SELECT *, 1 - pe_pct AS pe_score, 1 - pb_pct AS pb_score, roe_pct AS roe_score
    FROM ranked
),
scored AS (
    SELECT *,
        CASE WHEN sector IS NOT NULL AND sector_size >= 3
              AND (pe_score IS NOT NULL)::INT + (pb_score IS NOT NULL)::INT + (roe_score IS NOT NULL)::INT > 0
             THEN (coalesce(pe_score, 0) + coalesce(pb_score, 0) + coalesce(roe_score, 0))
                  / ((pe_score IS NOT NULL)::INT + (pb_score IS NOT NULL)::INT + (roe_score IS NOT NULL)::INT)
        END AS value_score
    FROM scores
)
