-- uses: manifest_claims, dedup_latest
WITH source AS (
    SELECT event_date, sum(row_count) AS row_count, sum(loss) AS loss, sum(amount) AS amount
    FROM manifest_claims
    WHERE event_date IS NOT NULL
    GROUP BY event_date
), sink AS (
    SELECT event_date, count(*) AS row_count, sum(amount) AS amount
    FROM dedup_latest
    GROUP BY event_date
)
SELECT event_date, coalesce(source.row_count, 0)::BIGINT AS source_rows,
       coalesce(loss, 0)::BIGINT AS expected_loss,
       coalesce(sink.row_count, 0) AS sink_rows,
       source_rows - expected_loss - sink_rows AS unexplained_rows,
       coalesce(source.amount, 0)::DECIMAL(28, 2) AS source_sum,
       coalesce(sink.amount, 0)::DECIMAL(28, 2) AS sink_sum,
       (source_sum - sink_sum)::DECIMAL(28, 2) AS sum_delta,
       CASE WHEN source.row_count IS NULL THEN 'UNEXPECTED_DAY'
            WHEN sink.row_count IS NULL AND unexplained_rows > 0 THEN 'MISSING_DAY'
            WHEN unexplained_rows <> 0 THEN 'ROW_MISMATCH'
            WHEN sum_delta <> 0 THEN 'SUM_MISMATCH'
            ELSE 'OK' END AS status
FROM source
FULL JOIN sink USING (event_date)
