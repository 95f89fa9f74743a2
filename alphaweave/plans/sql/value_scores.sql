-- sector-relative value score of every joined security
WITH @@_scored@@
SELECT ticker, sector, sector_size, pe_score, pb_score, roe_score, value_score FROM scored
