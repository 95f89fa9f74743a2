-- covariance pairs stated more than once with disagreeing values
WITH @@_conflicts@@
SELECT * FROM conflicts
