WITH volumes AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, customer_country, customer_id,
           count(*) AS txn_count, sum(amount_usd)::DECIMAL(28, 2) AS usd_sum
    FROM stored_facts
    GROUP BY ALL
)
SELECT month_start, customer_country,
       (row_number() OVER (market ORDER BY usd_sum DESC, customer_id))::INT AS place,
       customer_id, txn_count, usd_sum, (sum(usd_sum) OVER market)::DECIMAL(28, 2) AS country_usd
FROM volumes
WINDOW market AS (PARTITION BY month_start, customer_country)
QUALIFY place <= 10
