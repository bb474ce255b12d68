SELECT grouping(month_start, customer_country, customer_tier, transaction_type)::INT AS rolled_up,
       month_start, customer_country, customer_tier, transaction_type,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
       sum(amount_usd)::DECIMAL(28, 2) AS usd_sum, max(amount_usd) AS usd_max
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM stored_facts)
GROUP BY CUBE (month_start, customer_country, customer_tier, transaction_type)
HAVING count(*) > 0
