-- uses: widened_facts
SELECT transaction_id, lag(transaction_id) OVER charges AS previous_transaction_id,
       customer_id, amount, currency, event_timestamp,
       (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER charges) / 1e6
           AS gap_seconds
FROM widened_facts
WHERE event_timestamp IS NOT NULL
WINDOW charges AS (
    PARTITION BY customer_id, amount, currency, transaction_type, merchant_category
    ORDER BY event_timestamp, transaction_id
)
QUALIFY gap_seconds <= 120
