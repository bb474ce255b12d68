-- uses: widened_facts
SELECT transaction_id, customer_id, event_timestamp, count(*) OVER last_hour AS hour_count,
       (sum(amount_usd) OVER last_hour)::DECIMAL(28, 2) AS hour_usd
FROM widened_facts
WHERE event_timestamp IS NOT NULL
WINDOW last_hour AS (
    PARTITION BY customer_id ORDER BY event_timestamp RANGE INTERVAL 3600 SECONDS PRECEDING
)
QUALIFY hour_count >= 5
