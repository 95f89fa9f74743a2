-- row counts of a value-screen run
WITH @@_scored@@
SELECT (SELECT count(*) FROM dim_security) AS dim_rows,
       (SELECT count(*) FROM fact_security_snapshot) AS snapshot_rows,
       (SELECT count(*) FROM scored) AS joined,
       (SELECT count(value_score) FROM scored) AS scored,
       (SELECT count(*) FROM scored WHERE value_score >= 0.5) AS eligible,
       least((SELECT count(*) FROM scored WHERE value_score >= 0.5), 40) AS shortlisted
