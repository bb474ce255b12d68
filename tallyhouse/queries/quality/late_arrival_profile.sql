-- uses: ranked_copies
WITH arrivals AS (
    SELECT arg_min(event_date, copy_rank) AS day, (min(source_day) - day)::INT AS lag_days
    FROM ranked_copies
    WHERE feed = 'table'
    GROUP BY transaction_id
)
SELECT day AS event_date, lag_days, count(*) AS txn_count,
       (sum(count(*)) OVER (PARTITION BY day ORDER BY lag_days))::BIGINT AS cumulative_count,
       cumulative_count / sum(count(*)) OVER (PARTITION BY day) AS completeness
FROM arrivals
GROUP BY day, lag_days
