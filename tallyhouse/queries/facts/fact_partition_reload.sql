-- uses: daily_quotes, booking_rates
WITH restated AS (
    SELECT event_date, amount, amount_usd,
           coalesce(rate, booking_rate, 1) AS applied,
           CASE WHEN event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-15'
                THEN TRY_CAST(round(amount::DECIMAL(26, 2) * applied, 2) AS DECIMAL(18, 2))
                ELSE amount_usd END AS usd
    FROM stored_facts f
    LEFT JOIN booking_rates USING (currency)
    ASOF LEFT JOIN daily_quotes q ON q.currency = f.currency AND f.event_date >= q.rate_date
)
SELECT event_date, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount_sum,
       coalesce(sum(usd), 0)::DECIMAL(28, 2) AS usd_sum,
       count(*) FILTER (usd IS DISTINCT FROM amount_usd) AS rows_restated
FROM restated
GROUP BY event_date
