-- uses: reconcile_daily, validate_transactions
SELECT coalesce(sum(source_rows), 0)::BIGINT AS total_source_rows,
       coalesce(sum(sink_rows), 0)::BIGINT AS total_sink_rows,
       (SELECT count(*) FROM validate_transactions WHERE NOT is_valid) AS total_quarantined,
       (SELECT count(*) - count(DISTINCT transaction_id) FROM validate_transactions WHERE is_valid)
           AS total_duplicates_removed,
       count(*) AS days_checked, count(*) FILTER (status = 'OK') AS days_ok,
       count(*) FILTER (status <> 'OK') AS days_mismatch,
       coalesce(
           string_agg(event_date::VARCHAR, ',' ORDER BY event_date) FILTER (status <> 'OK'), ''
       ) AS mismatch_days
FROM reconcile_daily
