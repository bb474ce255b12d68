-- uses: dedup_latest
SELECT customer_id, sha256(min(event_date) || '|' || customer_id) AS customer_sk,
       min(event_date) AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current,
       count(*) AS txn_count, max(event_date) AS last_event_date,
       (SELECT min(change_date) FROM customer_changes c WHERE c.customer_id = f.customer_id)
           AS first_feed_date
FROM dedup_latest f
ANTI JOIN raw_customers USING (customer_id)
GROUP BY customer_id
