-- The rows that channel_backfill_model learns from, is tested on, and fills in.
-- uses: dedup_latest
SELECT transaction_id, channel,
       CASE WHEN (channel IN ('mobile', 'web', 'branch', 'atm')) IS NOT TRUE THEN 'backfill'
            WHEN source_day <= DATE '2026-04-26' THEN 'train'
            ELSE 'test' END AS data_split
FROM dedup_latest
