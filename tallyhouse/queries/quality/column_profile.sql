SELECT source_day, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(DISTINCT text) AS distinct_count,
       min(text) AS min_value, max(text) AS max_value, max(length(text))::INT AS max_length
FROM raw_transactions UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (
        transaction_id, customer_id, currency, transaction_type, merchant_category, event_date,
        event_timestamp, channel
    )
)
GROUP BY source_day, column_name
UNION ALL
SELECT source_day, 'amount', count(*), count(*) - count(amount), 0, count(DISTINCT amount),
       min(amount)::VARCHAR, max(amount)::VARCHAR, NULL
FROM raw_transactions
GROUP BY source_day
