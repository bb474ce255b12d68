-- uses: validate_transactions
WITH cutoffs AS (
    SELECT source_day,
           max(max(parsed_timestamp)) OVER (
               ORDER BY source_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 24 HOURS AS cutoff
    FROM validate_transactions
    WHERE is_valid
    GROUP BY source_day
)
SELECT source_day, cutoff,
       count(parsed_timestamp) - count(*) FILTER (parsed_timestamp < cutoff) AS timely_rows,
       count(*) FILTER (parsed_timestamp < cutoff) AS late_rows,
       count(*) - count(parsed_timestamp) AS untimed_rows,
       coalesce(sum(amount) FILTER (parsed_timestamp < cutoff), 0)::DECIMAL(28, 2) AS late_amount
FROM validate_transactions
JOIN cutoffs USING (source_day)
WHERE is_valid
GROUP BY source_day, cutoff
