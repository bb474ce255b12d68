WITH member_weeks AS (
    SELECT customer_id, date_trunc('month', min(effective_from))::DATE AS cohort_month,
           unnest(
               (
                   SELECT generate_series(
                       date_trunc('week', min(event_date)), max(event_date), INTERVAL 7 DAYS
                   )
                   FROM stored_facts
               )
           )::DATE AS week_start
    FROM stored_dim_customer
    GROUP BY customer_id
)
SELECT cohort_month, week_start, count(DISTINCT m.customer_id) AS cohort_size,
       count(DISTINCT f.customer_id) AS active_customers,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS usd_sum,
       active_customers / cohort_size AS active_share
FROM member_weeks m
LEFT JOIN stored_facts f
  ON f.customer_id = m.customer_id AND date_trunc('week', event_date) = week_start
GROUP BY cohort_month, week_start
