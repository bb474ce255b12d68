WITH daily AS (
    SELECT customer_id, event_date, count(*) AS day_count,
           sum(amount_usd)::DECIMAL(28, 2) AS day_usd
    FROM stored_facts
    GROUP BY ALL
)
SELECT *, (sum(day_count) OVER last_7)::BIGINT AS count_7d,
       (sum(day_usd) OVER last_7)::DECIMAL(28, 2) AS usd_7d,
       (sum(day_count) OVER last_30)::BIGINT AS count_30d,
       (sum(day_usd) OVER last_30)::DECIMAL(28, 2) AS usd_30d,
       (count(*) OVER last_30)::INT AS active_days_30d,
       (event_date - lag(event_date) OVER (PARTITION BY customer_id ORDER BY event_date))::INT
           AS days_since_previous
FROM daily
WINDOW last_7 AS (PARTITION BY customer_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY customer_id ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING)
