-- uses: scd2_initial_load, daily_changes
WITH deleted AS (
    SELECT DISTINCT customer_id, change_date AS effective_from, true AS gone
    FROM customer_deletions
    WHERE customer_id IS NOT NULL AND change_date > DATE '2026-04-01'
), entries AS (
    SELECT * EXCLUDE (effective_to, is_current), false AS gone FROM scd2_initial_load
    UNION ALL BY NAME
    SELECT *, false AS gone
    FROM daily_changes ANTI JOIN deleted USING (customer_id, effective_from)
    WHERE effective_from > DATE '2026-04-01'
    UNION ALL BY NAME
    FROM deleted
), starts AS (
    SELECT * FROM entries
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
    QUALIFY CASE WHEN lag(gone, 1, true) OVER history THEN NOT gone
                 ELSE gone OR [tier, address, city]
                     IS DISTINCT FROM lag([tier, address, city]) OVER history END
)
SELECT * EXCLUDE (gone),
       coalesce(lead(effective_from) OVER history - 1, DATE '9999-12-31') AS effective_to,
       lead(effective_from) OVER history IS NULL AS is_current,
       CASE lag(gone) OVER history WHEN true THEN 'return' WHEN false THEN 'change'
            ELSE if(effective_from = DATE '2026-04-01', 'initial', 'new') END AS opened_by,
       CASE lead(gone) OVER history WHEN true THEN 'deletion' WHEN false THEN 'change'
            END AS closed_by
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
QUALIFY NOT gone
