WITH running AS (
    SELECT customer_id, event_date, transaction_id, row_number() OVER day AS txns_so_far,
           (sum(amount_usd) OVER day)::DECIMAL(28, 2) AS usd_so_far
    FROM stored_facts
    WHERE transaction_type <> 'deposit'
    WINDOW day AS (
        PARTITION BY customer_id, event_date ORDER BY event_timestamp NULLS LAST, transaction_id
    )
)
SELECT * FROM running
WHERE usd_so_far > 2000
QUALIFY txns_so_far = min(txns_so_far) OVER (PARTITION BY customer_id, event_date)
