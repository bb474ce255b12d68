-- The stored facts in the present shape of the table, with times as plain UTC.
SELECT transaction_id, customer_id, amount, currency, transaction_type, merchant_category,
       event_date, make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
       NULL::VARCHAR AS channel, customer_name, customer_country, customer_tier, amount_usd
FROM stored_facts
