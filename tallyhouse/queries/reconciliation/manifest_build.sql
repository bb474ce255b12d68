-- uses: verdicts, ranked_copies
WITH lines AS (
    SELECT source_day, amount, copy_rank FROM ranked_copies WHERE feed = 'lines'
    UNION ALL
    SELECT source_day, amount, NULL FROM verdicts WHERE feed = 'lines' AND NOT is_valid
)
SELECT source_day::VARCHAR AS manifest_date, count(*) AS expected_row_count,
       coalesce(sum(amount) FILTER (copy_rank = 1), 0)::DECIMAL(28, 2) AS expected_sum_amount,
       count(*) FILTER (copy_rank IS NULL) AS bad_records_injected,
       count(*) FILTER (copy_rank > 1) AS duplicates_injected
FROM lines
GROUP BY source_day
