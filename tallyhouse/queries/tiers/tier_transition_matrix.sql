WITH months AS (
    SELECT unnest(
        generate_series(
            date_trunc('month', min(effective_from)), max(effective_from), INTERVAL 1 MONTH
        )
    )::DATE AS month_start
    FROM stored_dim_customer
), opening AS (
    SELECT month_start, customer_id,
           arg_max(coalesce(tier, '(unset)'), (effective_from, customer_sk)) AS state
    FROM months JOIN stored_dim_customer ON month_start - 1 BETWEEN effective_from AND effective_to
    GROUP BY ALL
), closing AS (
    SELECT month_start, customer_id,
           arg_max(coalesce(tier, '(unset)'), (effective_from, customer_sk)) AS state
    FROM months
    JOIN stored_dim_customer ON last_day(month_start) BETWEEN effective_from AND effective_to
    GROUP BY ALL
), moves AS (
    SELECT month_start, coalesce(opening.state, '(absent)') AS from_state,
           coalesce(closing.state, '(absent)') AS to_state, count(*) AS customers
    FROM opening FULL JOIN closing USING (month_start, customer_id)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY month_start, from_state) AS share FROM moves
