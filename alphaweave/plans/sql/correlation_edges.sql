-- one edge per unordered pair whose absolute correlation exceeds 0.5
WITH @@_pairs@@, @@_edges@@
SELECT * FROM edges
