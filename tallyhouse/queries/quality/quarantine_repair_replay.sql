-- uses: validate_transactions, dedup_latest, chosen_customers, booking_rates
WITH repaired AS (
    SELECT * REPLACE (
        upper(trim(currency, ' ')) AS currency,
        lower(trim(transaction_type, ' ')) AS transaction_type
    )
    FROM validate_transactions
    WHERE reject_reasons IN ('bad_currency', 'bad_type', 'bad_currency,bad_type')
)
SELECT transaction_id, r.customer_id, amount, currency, transaction_type, merchant_category,
       parsed_date AS event_date, parsed_timestamp AS event_timestamp, channel,
       c.name AS customer_name, c.country AS customer_country, c.tier AS customer_tier,
       TRY_CAST(round(amount::DECIMAL(28, 2) * booking_rate, 2) AS DECIMAL(18, 2)) AS amount_usd
FROM repaired r
JOIN booking_rates USING (currency)
LEFT JOIN chosen_customers c ON c.customer_id = r.customer_id
WHERE transaction_type IN ('deposit', 'withdrawal', 'transfer', 'payment')
  AND transaction_id NOT IN (SELECT transaction_id FROM dedup_latest)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY parsed_timestamp DESC NULLS LAST, source_day DESC, amount DESC, r.customer_id DESC,
             currency DESC, transaction_type DESC, merchant_category DESC NULLS LAST,
             parsed_date DESC, channel DESC NULLS LAST
) = 1
