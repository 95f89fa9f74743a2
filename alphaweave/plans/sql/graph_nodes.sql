-- nodes of the whole-table correlation graph with their degree
WITH @@_pairs@@, @@_edges@@
SELECT ticker, degree FROM degree
