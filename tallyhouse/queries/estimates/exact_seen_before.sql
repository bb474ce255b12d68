-- The answers that approx_seen_before screens for.
SELECT transaction_id, count(*) AS copies,
       transaction_id IN (SELECT transaction_id FROM stored_facts) AS is_stored
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
