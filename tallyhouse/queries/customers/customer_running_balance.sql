SELECT transaction_id, customer_id, event_date, row_number() OVER ledger AS line_no,
       if(transaction_type = 'deposit', amount_usd, -amount_usd) AS signed_usd,
       (sum(signed_usd) OVER ledger)::DECIMAL(28, 2) AS balance_usd
FROM stored_facts
WINDOW ledger AS (
    PARTITION BY customer_id ORDER BY event_date, event_timestamp NULLS LAST, transaction_id
)
