-- uses: manifest_claims, validate_transactions, dedup_latest
WITH claimed AS (
    SELECT batch_id, sum(row_count) AS n, sum(loss) AS loss, sum(amount) AS amount
    FROM manifest_claims
    GROUP BY batch_id
), received AS (
    SELECT batch_id, count(*) AS n, count(*) FILTER (NOT is_valid) AS bad
    FROM validate_transactions
    GROUP BY batch_id
), loaded AS (
    SELECT batch_id, count(*) AS n, sum(amount) AS amount FROM dedup_latest GROUP BY batch_id
)
SELECT batch_id, coalesce(claimed.n, 0)::BIGINT AS claimed_rows,
       coalesce(loss, 0)::BIGINT AS claimed_loss,
       coalesce(claimed.amount, 0)::DECIMAL(28, 2) AS claimed_sum,
       coalesce(received.n, 0) AS received_rows, coalesce(bad, 0) AS quarantined_rows,
       coalesce(loaded.n, 0) AS loaded_rows,
       coalesce(loaded.amount, 0)::DECIMAL(28, 2) AS loaded_sum,
       CASE WHEN claimed.n IS NULL THEN 'UNLISTED'
            WHEN received.n IS NULL THEN 'NOT_RECEIVED'
            WHEN received_rows <> claimed_rows THEN 'COUNT_MISMATCH'
            WHEN received_rows - loaded_rows <> claimed_loss THEN 'LOSS_MISMATCH'
            WHEN loaded_sum <> claimed_sum THEN 'SUM_MISMATCH'
            ELSE 'OK' END AS status
FROM claimed
FULL JOIN received USING (batch_id)
LEFT JOIN loaded USING (batch_id)
