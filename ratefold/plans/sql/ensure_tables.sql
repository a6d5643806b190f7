-- Row counts of target and audit after creating them where absent.
SELECT 'target' AS table_name, count(*) AS n_rows FROM rate_store UNION ALL SELECT 'audit', count(*) FROM load_audit
