-- uses: verdicts
SELECT source_day, transaction_id, customer_id, amount, currency,
       if(is_valid, 'clean', 'quarantine') AS route, reject_reasons
FROM verdicts
WHERE feed = 'lines'
