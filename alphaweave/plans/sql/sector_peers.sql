-- each security's sector and the number of other members
WITH m AS (SELECT DISTINCT ticker, sector FROM dim_security WHERE sector IS NOT NULL)
SELECT ticker, sector, count(*) OVER (PARTITION BY sector) - 1 AS peers FROM m
