-- every stated covariance pair in both directions, diagonal once
WITH @@_pairs@@
SELECT * FROM sym
