-- within-sector average-tie percentile ranks of three value factors
WITH @@_scored@@
SELECT ticker, sector, pe_pct, pb_pct, roe_pct FROM ranked
