-- share price implied by trailing P/E and EPS
SELECT ticker,
       (CASE WHEN CAST(pe_ratio_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE pe_ratio_ttm END) AS pe_ratio_ttm,
       (CASE WHEN CAST(eps_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE eps_ttm END) AS eps_ttm,
       CASE WHEN (CASE WHEN CAST(eps_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE eps_ttm END) > 0
            THEN (CASE WHEN CAST(pe_ratio_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE pe_ratio_ttm END) * (CASE WHEN CAST(eps_ttm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE eps_ttm END) END AS implied_price
FROM fact_security_snapshot
