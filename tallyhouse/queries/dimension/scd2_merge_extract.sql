-- uses: scd2_detect_changes, scd2_initial_load
WITH effective AS (
    SELECT customer_id FROM scd2_detect_changes WHERE change_type IN ('new', 'changed')
    EXCEPT
    SELECT customer_id FROM stored_dim_customer WHERE effective_from >= DATE '2026-04-01'
)
SELECT d.* REPLACE (
           if(is_current AND e.customer_id IS NOT NULL, DATE '2026-03-31', effective_to)
               AS effective_to,
           is_current AND e.customer_id IS NULL AS is_current
       ),
       d.customer_sk AS stored_sk
FROM stored_dim_customer d
LEFT JOIN effective e ON e.customer_id = d.customer_id
UNION ALL
SELECT *, NULL FROM scd2_initial_load SEMI JOIN effective USING (customer_id)
