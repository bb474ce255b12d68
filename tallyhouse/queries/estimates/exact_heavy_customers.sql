-- The customers that approx_heavy_customers may list; it must list those that are not optional.
SELECT source_day, customer_id, count(*) AS exact_rows,
       sum(count(*)) OVER (PARTITION BY source_day) AS day_rows,
       exact_rows < 0.01 * day_rows AS is_optional
FROM raw_transactions
WHERE customer_id IS NOT NULL
GROUP BY source_day, customer_id
QUALIFY exact_rows >= 0.005 * day_rows
