-- strong-link counts grouped by the sectors of both ends
WITH @@_pairs@@, @@_edges@@
SELECT s1.sector, s2.sector AS neighbour_sector, count(*) AS links,
       count(DISTINCT a.src) AS tickers, avg(a.weight) AS avg_weight
FROM adj a
LEFT JOIN dim_security s1 ON s1.ticker = a.src
LEFT JOIN dim_security s2 ON s2.ticker = a.dst
GROUP BY 1, 2
