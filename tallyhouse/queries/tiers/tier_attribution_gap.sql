-- uses: tier_at_transaction_time
SELECT date_trunc('month', f.event_date)::DATE AS month_start, customer_tier AS loaded_tier,
       tier_at_event AS event_tier,
       count(*) AS txn_count, count(DISTINCT f.customer_id) AS customers,
       sum(f.amount_usd)::DECIMAL(28, 2) AS usd_sum,
       customer_tier IS NOT DISTINCT FROM tier_at_event AS agrees
FROM stored_facts f
JOIN tier_at_transaction_time USING (transaction_id)
GROUP BY ALL
