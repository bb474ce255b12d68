-- uses: fact_upsert
SELECT event_date, count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(28, 2) AS amount_sum, sum(amount_usd)::DECIMAL(28, 2) AS usd_sum
FROM fact_upsert
GROUP BY event_date
