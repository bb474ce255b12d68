SELECT event_date, currency, transaction_type, count(*) AS txn_count,
       count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(28, 2) AS amount_sum, sum(amount_usd)::DECIMAL(28, 2) AS usd_sum
FROM stored_facts
WHERE event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
GROUP BY ALL
