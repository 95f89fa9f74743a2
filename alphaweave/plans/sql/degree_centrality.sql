-- degree over (nodes - 1)
WITH @@_pairs@@, @@_edges@@
SELECT ticker, CASE WHEN (SELECT count(*) FROM nodes) <= 1 THEN 1.0
                    ELSE degree / ((SELECT count(*) FROM nodes) - 1) END AS degree_centrality
FROM degree
