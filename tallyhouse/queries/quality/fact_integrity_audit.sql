-- uses: widened_facts, tier_at_transaction_time, booking_rates
WITH findings AS (
    SELECT f.event_date, unnest([
        nullif(match_kind, 'matched'),
        CASE WHEN event_timestamp IS NULL THEN 'untimed' END,
        CASE WHEN event_timestamp::DATE <> f.event_date THEN 'time_on_other_day' END,
        CASE WHEN f.amount_usd <> round(amount::DECIMAL(28, 2) * coalesce(booking_rate, 1), 2)
             THEN 'misbooked' END
    ]) AS issue
    FROM widened_facts f
    JOIN tier_at_transaction_time USING (transaction_id)
    LEFT JOIN booking_rates USING (currency)
)
SELECT event_date, issue, count(*) AS occurrences FROM findings WHERE issue IS NOT NULL GROUP BY ALL
