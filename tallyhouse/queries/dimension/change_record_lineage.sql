-- uses: scd2_replay_feeds
WITH versions AS (
    SELECT customer_id, effective_from AS change_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY effective_from) AS version_no
    FROM scd2_replay_feeds
)
SELECT change_id, customer_id, change_date,
       CASE WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN change_date <= DATE '2026-04-01' THEN 'back_dated'
            WHEN change_id < max(change_id) OVER same_day THEN 'superseded'
            WHEN version_no = 1 THEN 'new_customer'
            WHEN version_no > 1 THEN 'new_version'
            ELSE 'no_effect' END AS fate
FROM customer_changes
LEFT JOIN versions USING (customer_id, change_date)
WINDOW same_day AS (PARTITION BY customer_id, change_date)
