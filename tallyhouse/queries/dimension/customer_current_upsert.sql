-- uses: chosen_customers
WITH records AS (
    SELECT *, DATE '2026-04-01' AS change_date FROM chosen_customers
    UNION ALL BY NAME
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL AND change_date > DATE '2026-04-01'
)
SELECT customer_id, name, email, address, city, country, tier, change_date AS last_updated,
       count(change_id) OVER customer AS feed_rows, feed_rows = count(*) OVER customer AS is_new
FROM records
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY change_date DESC, change_id DESC) = 1
