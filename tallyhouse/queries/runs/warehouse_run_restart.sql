-- uses: validate_transactions, silver_transform, dim_customer_build, reconcile_daily
SELECT 'quarantine' AS output_name, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum
FROM validate_transactions WHERE NOT is_valid
UNION ALL
SELECT 'facts', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM silver_transform
UNION ALL
SELECT 'dimension', count(*), NULL FROM dim_customer_build
UNION ALL
SELECT 'report', count(*), coalesce(sum(sink_sum), 0)::DECIMAL(28, 2) FROM reconcile_daily
