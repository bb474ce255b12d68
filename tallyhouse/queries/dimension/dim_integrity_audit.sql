WITH ordered AS (
    SELECT customer_id,
           effective_from - max(effective_to) OVER (
               history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS days_after,
           [tier, address, city]
               IS NOT DISTINCT FROM lag([tier, address, city]) OVER history AS repeats
    FROM stored_dim_customer
    WHERE effective_to >= effective_from
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk)
), findings AS (
    SELECT customer_id, 'no_current' AS issue
    FROM stored_dim_customer
    GROUP BY customer_id
    HAVING NOT bool_or(is_current)
    UNION ALL
    (
        SELECT customer_id, 'many_current'
        FROM stored_dim_customer
        WHERE is_current
        QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
    )
    UNION ALL
    SELECT customer_id, 'inverted' FROM stored_dim_customer WHERE effective_to < effective_from
    UNION ALL
    SELECT customer_id, 'flag_mismatch'
    FROM stored_dim_customer
    WHERE is_current <> (effective_to = DATE '9999-12-31')
    UNION ALL
    SELECT customer_id, 'overlap' FROM ordered WHERE days_after <= 0
    UNION ALL
    SELECT customer_id, 'gap' FROM ordered WHERE days_after > 1
    UNION ALL
    SELECT customer_id, 'no_change' FROM ordered WHERE repeats
)
SELECT customer_id, issue, count(*) AS occurrences FROM findings GROUP BY ALL
