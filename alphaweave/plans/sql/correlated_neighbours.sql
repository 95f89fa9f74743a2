-- every strong link of each security, in both directions
WITH @@_pairs@@, @@_edges@@
SELECT src AS ticker, dst AS neighbour, correlation, weight FROM adj
