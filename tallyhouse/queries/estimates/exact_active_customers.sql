-- The numbers that approx_active_customers estimates.
SELECT d.customer_country, d.event_date,
       count(*) FILTER (f.event_date = d.event_date) AS txn_count,
       count(DISTINCT customer_id) FILTER (f.event_date = d.event_date) AS exact_1d,
       count(DISTINCT customer_id) FILTER (f.event_date > d.event_date - 7) AS exact_7d,
       count(DISTINCT customer_id) AS exact_30d
FROM (SELECT DISTINCT customer_country, event_date FROM stored_facts) d
JOIN stored_facts f
  ON f.customer_country IS NOT DISTINCT FROM d.customer_country
 AND f.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.customer_country, d.event_date
