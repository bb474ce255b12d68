-- The counts that daily_volume_forecast predicts, with the naive baseline.
WITH grid AS (
    SELECT currency, transaction_type,
           count(*) FILTER (event_date >= DATE '2026-02-18') / 28 AS baseline_count,
           DATE '2026-03-18' + unnest(range(14))::INT AS event_date
    FROM stored_facts f
    WHERE f.event_date <= DATE '2026-03-17'
    GROUP BY currency, transaction_type
)
SELECT currency, transaction_type, event_date, count(transaction_id) AS actual_count, baseline_count
FROM grid
LEFT JOIN stored_facts USING (currency, transaction_type, event_date)
GROUP BY ALL
