-- uses: manifest_claims
WITH counted AS (
    SELECT batch_id, sum(copies - 1)::BIGINT AS repeated,
           count(*) FILTER (event_date IS NULL) AS unusable_date,
           count(*) FILTER (
               expected_row_count IS NULL OR bad_records_injected IS NULL
               OR duplicates_injected IS NULL OR (abs(expected_sum_amount) < 1e26) IS NOT TRUE
           ) AS missing_number,
           count(*) FILTER (
               least(expected_row_count, bad_records_injected, duplicates_injected) < 0
               OR bad_records_injected::BIGINT + duplicates_injected > expected_row_count
           ) AS impossible_counts
    FROM manifest_claims
    GROUP BY batch_id
)
SELECT * FROM counted
UNPIVOT (occurrences FOR issue IN (repeated, unusable_date, missing_number, impossible_counts))
WHERE occurrences > 0
