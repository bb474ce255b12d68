WITH days AS (
    SELECT unnest(generate_series(min(effective_from), max(effective_from), INTERVAL 1 DAY))::DATE
        AS as_of_date
    FROM stored_dim_customer
), in_force AS (
    SELECT as_of_date, tier
    FROM days
    JOIN stored_dim_customer ON as_of_date BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, customer_id ORDER BY effective_from DESC, customer_sk DESC
    ) = 1
)
SELECT as_of_date, tier, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_date) AS share
FROM in_force
GROUP BY as_of_date, tier
