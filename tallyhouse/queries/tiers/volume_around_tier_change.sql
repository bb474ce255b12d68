-- uses: tier_change_history
SELECT c.customer_id, change_date, old_tier, new_tier,
       count(*) FILTER (event_date < change_date) AS txns_before,
       coalesce(sum(amount_usd) FILTER (event_date < change_date), 0)::DECIMAL(28, 2) AS usd_before,
       count(*) FILTER (event_date >= change_date) AS txns_after,
       coalesce(sum(amount_usd) FILTER (event_date >= change_date), 0)::DECIMAL(28, 2) AS usd_after,
       (change_date - 14 >= (SELECT min(event_date) FROM stored_facts)
           AND change_date + 13 <= (SELECT max(event_date) FROM stored_facts)) IS TRUE
           AS fully_observed
FROM tier_change_history c
LEFT JOIN stored_facts f
  ON f.customer_id = c.customer_id AND event_date BETWEEN change_date - 14 AND change_date + 13
GROUP BY c.customer_id, change_date, old_tier, new_tier
