-- uses: fact_upsert, plausible_versions, scd2_initial_load, daily_changes
-- uses: validate_transactions, reconcile_daily
WITH entries AS (
    SELECT customer_id, effective_from, [tier, address, city] AS state
    FROM (
        SELECT *, 0 AS standing FROM plausible_versions
        UNION ALL BY NAME SELECT *, 1 AS standing FROM scd2_initial_load
        UNION ALL BY NAME SELECT *, 2 AS standing FROM daily_changes
    )
    QUALIFY standing = max(standing) OVER (PARTITION BY customer_id, effective_from)
), starts AS (
    SELECT * FROM entries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customer_id ORDER BY effective_from
    )
), merged AS (
    SELECT event_date AS day, count(*) AS fact_rows, sum(amount_usd) AS fact_usd,
           count(*) FILTER (merge_action IN ('inserted', 'updated')) AS loaded,
           count(*) FILTER ((event_date >= known_from) IS NOT TRUE) AS unversioned
    FROM fact_upsert
    LEFT JOIN (
        SELECT customer_id, min(effective_from) AS known_from FROM starts GROUP BY ALL
    ) USING (customer_id)
    GROUP BY ALL
)
SELECT day, coalesce(fact_rows, 0) AS fact_rows, coalesce(fact_usd, 0)::DECIMAL(28, 2) AS fact_usd,
       coalesce(loaded, 0) AS loaded_rows, coalesce(unversioned, 0) AS unversioned_rows,
       coalesce(stale, 0) AS stale_rows, coalesce(quarantined, 0) AS quarantined_rows,
       coalesce(started, 0) AS versions_started,
       CASE abs(expected - loaded_rows - stale_rows) <= 1
            WHEN true THEN 'OK' WHEN false THEN 'MISMATCH' END AS status
FROM merged
FULL JOIN (
    SELECT n.event_date AS day, count(*) AS stale
    FROM silver_transform n JOIN fact_upsert USING (transaction_id)
    WHERE merge_action = 'stale'
    GROUP BY ALL
) USING (day)
FULL JOIN (
    SELECT source_day AS day, count(*) AS quarantined
    FROM validate_transactions WHERE NOT is_valid GROUP BY ALL
) USING (day)
FULL JOIN (SELECT effective_from AS day, count(*) AS started FROM starts GROUP BY ALL) USING (day)
FULL JOIN (
    SELECT event_date AS day, source_rows - expected_loss AS expected FROM reconcile_daily
) USING (day)
