SELECT customer_id, currency, count(*) FILTER (is_old) AS archived_rows,
       count(*) FILTER (NOT is_old) AS live_rows,
       sum(if(is_old, moved, 0))::DECIMAL(28, 2) AS forward_amount,
       sum(if(is_old, moved_usd, 0))::DECIMAL(28, 2) AS forward_usd,
       sum(moved)::DECIMAL(28, 2) AS balance_amount, sum(moved_usd)::DECIMAL(28, 2) AS balance_usd
FROM (
    SELECT customer_id, currency, event_date < DATE '2026-03-01' AS is_old,
           if(transaction_type = 'deposit', amount, -amount) AS moved,
           if(transaction_type = 'deposit', amount_usd, -amount_usd) AS moved_usd
    FROM stored_facts
)
GROUP BY ALL
