-- uses: validate_transactions
WITH records AS (
    SELECT DISTINCT transaction_id, parsed_timestamp, amount, currency,
           date_trunc('hour', parsed_timestamp) AS window_start
    FROM validate_transactions
    WHERE is_valid AND parsed_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, currency,
       count(*) AS record_count, sum(amount)::DECIMAL(28, 2) AS amount_sum,
       max(amount) AS amount_max
FROM records
GROUP BY window_start, currency
