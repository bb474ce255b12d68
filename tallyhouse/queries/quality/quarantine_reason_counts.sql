-- uses: validate_transactions, booking_rates
WITH checks AS (
    SELECT source_day, reject_reasons,
           round(amount::DECIMAL(28, 2) * coalesce(booking_rate, 1), 2) AS usd,
           unnest(['null_transaction_id', 'null_customer_id', 'null_amount', 'nonpositive_amount',
                   'bad_currency', 'bad_type', 'bad_date', 'future_date']) AS reason
    FROM validate_transactions
    LEFT JOIN booking_rates USING (currency)
)
SELECT source_day, reason, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed,
       count(*) FILTER (reject_reasons = reason) AS rows_sole,
       rows_failed / rows_checked AS fail_rate,
       coalesce(sum(usd) FILTER (failed), 0)::DECIMAL(28, 2) AS usd_failed
FROM (SELECT *, list_contains(string_split(reject_reasons, ','), reason) AS failed FROM checks)
GROUP BY source_day, reason
