-- uses: plausible_versions
WITH starts AS (
    SELECT * FROM plausible_versions
    QUALIFY [tier, address, city]
        IS DISTINCT FROM lag([tier, address, city]) OVER (
            PARTITION BY customer_id ORDER BY effective_from
        )
), survivors AS (
    SELECT customer_sk,
           coalesce(lead(effective_from) OVER history - 1, DATE '9999-12-31') AS effective_to,
           lead(effective_from) OVER history IS NULL AS is_current
    FROM starts
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
)
SELECT customer_sk, customer_id, effective_from, s.effective_to, s.is_current,
       CASE WHEN s.is_current IS NULL THEN 'dropped'
            WHEN s.effective_to = d.effective_to AND s.is_current = d.is_current THEN 'kept'
            ELSE 'adjusted' END AS action
FROM stored_dim_customer d
LEFT JOIN survivors s USING (customer_sk)
