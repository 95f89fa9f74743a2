-- pairs two strong links apart, not directly linked, with common-neighbour counts
WITH @@_pairs@@, @@_edges@@
SELECT a.src AS ticker, b.dst AS other, count(DISTINCT a.dst) AS via
FROM adj a JOIN adj b ON a.dst = b.src
WHERE a.src <> b.dst
  AND NOT EXISTS (SELECT 1 FROM adj d WHERE d.src = a.src AND d.dst = b.dst)
GROUP BY 1, 2
