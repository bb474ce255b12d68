WITH grid AS (
    SELECT currency, transaction_type,
           unnest(
               (
                   SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)
                   FROM stored_facts
               )
           )::DATE AS event_date
    FROM (SELECT DISTINCT currency, transaction_type FROM stored_facts)
), counts AS (
    SELECT currency, transaction_type, event_date, count(transaction_id) AS txn_count
    FROM grid LEFT JOIN stored_facts USING (currency, transaction_type, event_date)
    GROUP BY ALL
)
SELECT *,
       (lag(txn_count, 7) OVER series + lag(txn_count, 14) OVER series
           + lag(txn_count, 21) OVER series + lag(txn_count, 28) OVER series) / 4 AS baseline,
       CASE WHEN txn_count < baseline / 2 THEN 'low'
            WHEN txn_count > baseline * 1.5 THEN 'high'
            ELSE 'none' END AS alert
FROM counts
WINDOW series AS (PARTITION BY currency, transaction_type ORDER BY event_date)
