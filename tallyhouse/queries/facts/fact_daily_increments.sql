-- uses: validate_transactions, ranked_copies
WITH days AS (
    SELECT source_day, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS quarantined
    FROM validate_transactions
    GROUP BY source_day
), tables AS (
    SELECT d.source_day, min(c.source_day) AS first_day,
           arg_min(c.source_day, copy_rank) AS best_day,
           arg_min_null(amount_usd, copy_rank) AS usd
    FROM days d
    JOIN ranked_copies c ON c.source_day <= d.source_day
    WHERE feed = 'table'
    GROUP BY d.source_day, transaction_id
)
SELECT source_day, rows_read, quarantined, count(*) FILTER (first_day = source_day) AS inserted,
       count(*) FILTER (first_day < source_day AND best_day = source_day) AS updated,
       rows_read - quarantined - inserted - updated AS discarded,
       count(first_day) AS table_rows, coalesce(sum(usd), 0)::DECIMAL(28, 2) AS table_usd
FROM days
LEFT JOIN tables USING (source_day)
GROUP BY source_day, rows_read, quarantined
