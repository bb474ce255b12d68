-- uses: validate_transactions, silver_transform, dim_customer_build, reconcile_report
SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
       (SELECT count(*) FROM validate_transactions WHERE is_valid) AS clean_rows,
       total_quarantined AS quarantined_rows, total_duplicates_removed AS duplicates_removed,
       (SELECT count(*) FROM silver_transform) AS fact_rows,
       (SELECT coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) FROM silver_transform) AS fact_usd,
       (SELECT count(*) FROM dim_customer_build) AS dim_rows,
       (SELECT count(*) FROM dim_customer_build WHERE is_current) AS dim_current,
       (SELECT count(*) FROM dim_customer_build WHERE NOT is_current) AS dim_historical,
       days_checked, days_ok, days_mismatch
FROM reconcile_report
