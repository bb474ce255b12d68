-- The amounts whose quantiles approx_amount_quantiles estimates.
SELECT date_trunc('month', event_date)::DATE AS month_start, customer_tier, transaction_type,
       count(*) AS txn_count, list(amount_usd ORDER BY amount_usd) AS amounts
FROM stored_facts
GROUP BY ALL
