-- The last usable quote per currency and day.
SELECT currency, rate_date, arg_max(rate_to_usd, quote_id) AS rate
FROM fx_rates
WHERE rate_to_usd > 0
GROUP BY ALL
