-- The valid rows of both feeds, typed; copy_rank 1 is the copy of a transaction that is kept.
-- uses: verdicts, booking_rates
SELECT feed, transaction_id, customer_id, amount, currency, transaction_type, merchant_category,
       parsed_date AS event_date, parsed_timestamp AS event_timestamp, channel, source_day,
       batch_id,
       TRY_CAST(round(amount::DECIMAL(28, 2) * booking_rate, 2) AS DECIMAL(18, 2)) AS amount_usd,
       row_number() OVER (
           PARTITION BY feed, transaction_id
           ORDER BY parsed_timestamp DESC NULLS LAST, source_day DESC, amount DESC,
                    customer_id DESC, currency DESC,
                    transaction_type DESC, merchant_category DESC NULLS LAST, parsed_date DESC,
                    channel DESC NULLS LAST, batch_id DESC
       ) AS copy_rank
FROM verdicts
JOIN booking_rates USING (currency)
WHERE is_valid
