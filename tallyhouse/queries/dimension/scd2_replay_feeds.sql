-- uses: scd2_initial_load, daily_changes
WITH entries AS (
    SELECT * EXCLUDE (effective_to, is_current) FROM scd2_initial_load
    UNION ALL
    SELECT * FROM daily_changes WHERE effective_from > DATE '2026-04-01'
), starts AS (
    SELECT * FROM entries
    QUALIFY [tier, address, city]
        IS DISTINCT FROM lag([tier, address, city]) OVER (
            PARTITION BY customer_id ORDER BY effective_from
        )
)
SELECT *, coalesce(lead(effective_from) OVER history - 1, DATE '9999-12-31') AS effective_to,
       lead(effective_from) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
