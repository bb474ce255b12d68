SELECT * EXCLUDE (is_current)
FROM stored_dim_customer
WHERE DATE '2026-03-15' BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC
) = 1
