-- uses: widened_facts, silver_transform
WITH actions AS (
    SELECT transaction_id,
           CASE WHEN s.transaction_id IS NULL THEN 'inserted'
                WHEN n.transaction_id IS NULL THEN 'untouched'
                WHEN s.event_timestamp IS NULL OR n.event_timestamp >= s.event_timestamp
                    THEN 'updated'
                ELSE 'stale' END AS merge_action
    FROM widened_facts s
    FULL JOIN silver_transform n USING (transaction_id)
)
SELECT *
FROM widened_facts JOIN actions USING (transaction_id)
WHERE merge_action IN ('untouched', 'stale')
UNION ALL
SELECT *
FROM silver_transform JOIN actions USING (transaction_id)
WHERE merge_action IN ('inserted', 'updated')
