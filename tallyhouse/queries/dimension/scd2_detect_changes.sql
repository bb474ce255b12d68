-- uses: chosen_customers
WITH live AS (
    SELECT * FROM stored_dim_customer
    WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC
    ) = 1
)
SELECT customer_id,
       CASE WHEN d.customer_id IS NULL THEN 'new'
            WHEN c.customer_id IS NULL THEN 'absent'
            WHEN (c.tier, c.address, c.city) IS DISTINCT FROM (d.tier, d.address, d.city)
                THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN c.tier IS DISTINCT FROM d.tier THEN 'tier' END,
           CASE WHEN c.address IS DISTINCT FROM d.address THEN 'address' END,
           CASE WHEN c.city IS DISTINCT FROM d.city THEN 'city' END
       ) ELSE '' END AS changed_columns,
       d.tier AS old_tier, c.tier AS new_tier
FROM chosen_customers c
FULL JOIN live d USING (customer_id)
