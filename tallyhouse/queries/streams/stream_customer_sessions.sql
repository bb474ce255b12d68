-- uses: widened_facts
WITH marked AS (
    SELECT *,
           event_timestamp > lag(event_timestamp) OVER (
               PARTITION BY customer_id ORDER BY event_timestamp
           ) + INTERVAL 30 MINUTES AS opens
    FROM widened_facts
    WHERE event_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_timestamp)
               AS session_no
    FROM marked
)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS txn_count, sum(amount_usd)::DECIMAL(28, 2) AS usd_sum
FROM numbered
GROUP BY customer_id, session_no
