-- uses: validate_transactions, ranked_copies, dedup_latest
WITH records AS (
    SELECT transaction_id, amount, source_day, batch_id, 'quarantined' AS fate
    FROM validate_transactions WHERE NOT is_valid
    UNION ALL
    SELECT transaction_id, amount, source_day, batch_id, if(copy_rank = 1, 'loaded', 'duplicate')
    FROM ranked_copies WHERE feed = 'table'
)
SELECT r.*, f.event_date AS fact_date, f.batch_id AS fact_batch_id
FROM records r
LEFT JOIN dedup_latest f ON f.transaction_id = r.transaction_id
