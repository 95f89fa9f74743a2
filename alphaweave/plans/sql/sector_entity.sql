-- distinct sectors with member and industry counts
SELECT sector, count(DISTINCT ticker) AS securities, count(DISTINCT industry) AS industries
FROM dim_security WHERE sector IS NOT NULL GROUP BY sector
