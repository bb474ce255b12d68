-- uses: widened_facts, fact_upsert
WITH merged AS (SELECT * EXCLUDE (merge_action) FROM fact_upsert)
SELECT event_date, count(b.transaction_id) AS rows_before, count(a.transaction_id) AS rows_after,
       count(*) - rows_before AS rows_added, count(*) - rows_after AS rows_removed,
       count(*) FILTER (a.transaction_id = b.transaction_id AND a IS DISTINCT FROM b)
           AS rows_changed,
       (coalesce(sum(a.amount_usd), 0) - coalesce(sum(b.amount_usd), 0))::DECIMAL(28, 2)
           AS usd_delta,
       rows_before AS rows_restored
FROM widened_facts b
FULL JOIN merged a USING (event_date, transaction_id)
GROUP BY event_date
