-- the stamped 40-name value shortlist written by the value-screen job
WITH @@_scored@@
SELECT ticker, sector, industry, market_index, pe_ratio_ttm, price_to_book, return_on_equity,
       eps_ttm, annualised_return, value_score, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS as_of_date
FROM scored WHERE value_score >= 0.5
ORDER BY value_score DESC, ticker ASC LIMIT 40
