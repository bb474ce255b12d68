-- uses: widened_facts, fact_upsert
WITH new_rows AS (
    SELECT * EXCLUDE (merge_action) FROM fact_upsert
    EXCEPT
    SELECT * FROM widened_facts
)
SELECT *, 'insert' AS change_type FROM new_rows ANTI JOIN widened_facts USING (transaction_id)
UNION ALL
SELECT *, 'update_after' FROM new_rows SEMI JOIN widened_facts USING (transaction_id)
UNION ALL
SELECT *, 'update_before' FROM widened_facts SEMI JOIN new_rows USING (transaction_id)
