-- The last change record per customer and date, as a version.
SELECT sha256('#' || change_id || '|' || change_date || '|' || customer_id) AS customer_sk,
       customer_id, name, email, address, city, country, tier, change_date AS effective_from
FROM customer_changes
WHERE customer_id IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, change_date)
