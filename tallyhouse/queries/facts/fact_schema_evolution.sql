-- uses: dedup_latest
SELECT * EXCLUDE (source_day, batch_id)
         REPLACE (CASE WHEN source_day >= DATE '2026-04-16' THEN channel END AS channel)
FROM dedup_latest
