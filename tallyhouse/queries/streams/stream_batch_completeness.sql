-- uses: manifest_claims
WITH announced AS (
    SELECT batch_id, sum(row_count)::BIGINT AS announced_rows FROM manifest_claims GROUP BY batch_id
), received AS (
    SELECT batch_id, count(*) AS n FROM raw_transactions GROUP BY batch_id
)
SELECT batch_id, announced_rows, coalesce(n, 0) AS received_rows,
       CASE sign(received_rows - announced_rows)
           WHEN 0 THEN 'complete'
           WHEN -1 THEN 'waiting'
           WHEN 1 THEN 'excess'
           ELSE 'unannounced' END AS batch_state
FROM announced
FULL JOIN received USING (batch_id)
