-- uses: ranked_copies
WITH copies AS (
    SELECT *,
           (
               customer_id, amount, currency, transaction_type, merchant_category, event_date,
               event_timestamp, channel
           ) AS content,
           rank() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC NULLS LAST) = 1
               AS is_latest
    FROM ranked_copies
    WHERE feed = 'table'
)
SELECT transaction_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(source_day) AS first_source_day, max(source_day) AS last_source_day,
       count(DISTINCT event_date) AS event_dates,
       (max(amount) - min(amount))::DECIMAL(18, 2) AS amount_spread,
       CASE WHEN versions = 1 THEN 'exact'
            WHEN count(DISTINCT content) FILTER (is_latest) > 1 THEN 'ambiguous'
            ELSE 'corrected' END AS kind
FROM copies
GROUP BY transaction_id
HAVING count(*) > 1
