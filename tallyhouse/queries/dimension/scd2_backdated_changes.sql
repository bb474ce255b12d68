-- uses: plausible_versions, daily_changes
WITH entries AS (
    SELECT * EXCLUDE (effective_to, is_current), 'stored' AS origin
    FROM plausible_versions ANTI JOIN daily_changes USING (customer_id, effective_from)
    UNION ALL
    SELECT *, 'feed' FROM daily_changes
), starts AS (
    SELECT * FROM entries
    QUALIFY [tier, address, city]
        IS DISTINCT FROM lag([tier, address, city]) OVER (
            PARTITION BY customer_id ORDER BY effective_from
        )
)
SELECT * EXCLUDE (origin),
       coalesce(lead(effective_from) OVER history - 1, DATE '9999-12-31') AS effective_to,
       lead(effective_from) OVER history IS NULL AS is_current, origin
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
