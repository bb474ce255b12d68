-- uses: dedup_latest, daily_quotes, booking_rates
SELECT transaction_id, event_date, t.currency, amount, rate_date,
       coalesce(rate, booking_rate)::DECIMAL(12, 6) AS rate_to_usd,
       TRY_CAST(round(amount::DECIMAL(26, 2) * rate_to_usd, 2) AS DECIMAL(18, 2)) AS amount_usd
FROM dedup_latest t
JOIN booking_rates USING (currency)
ASOF LEFT JOIN daily_quotes q ON q.currency = t.currency AND t.event_date >= q.rate_date
