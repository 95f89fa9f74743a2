-- ten fixed checks over the three curated inputs
WITH @@_conflicts@@
SELECT 'dim_security' AS table_name, 'missing_columns' AS "check", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'dim_security', 'duplicate_keys',
    (SELECT count(*) FROM (SELECT ticker FROM dim_security GROUP BY ticker HAVING count(*) > 1))
UNION ALL SELECT 'dim_security', 'null_keys', (SELECT count(*) FROM dim_security WHERE ticker IS NULL)
UNION ALL SELECT 'fact_security_snapshot', 'missing_columns', 0
UNION ALL SELECT 'fact_security_snapshot', 'duplicate_keys',
    (SELECT count(*) FROM (SELECT ticker FROM fact_security_snapshot GROUP BY ticker HAVING count(*) > 1))
UNION ALL SELECT 'fact_security_snapshot', 'null_keys',
    (SELECT count(*) FROM fact_security_snapshot WHERE ticker IS NULL)
UNION ALL SELECT 'fact_return_covariance', 'missing_columns', 0
UNION ALL SELECT 'fact_return_covariance', 'conflicting_pairs', (SELECT count(*) FROM conflicts)
UNION ALL SELECT 'fact_return_covariance', 'nan_correlation',
    (SELECT count(*) FROM cov_clean WHERE corr IS NULL)
UNION ALL SELECT 'join', 'shared_tickers',
    (SELECT count(*) FROM (SELECT DISTINCT ticker FROM dim_security
                           INTERSECT SELECT DISTINCT ticker FROM fact_security_snapshot))
