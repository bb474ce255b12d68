WITH grid AS (
    SELECT customer_id,
           unnest(
               generate_series(
                   date_trunc('month', min(event_date)), (SELECT max(event_date) FROM stored_facts),
                   INTERVAL 1 MONTH
               )
           )::DATE AS month_start
    FROM stored_facts
    GROUP BY customer_id
), months AS (
    SELECT g.customer_id, month_start, count(transaction_id) AS txn_count,
           coalesce(sum(amount_usd) FILTER (transaction_type = 'deposit'), 0)::DECIMAL(28, 2)
               AS in_usd,
           coalesce(sum(amount_usd) FILTER (transaction_type <> 'deposit'), 0)::DECIMAL(28, 2)
               AS out_usd
    FROM grid g
    LEFT JOIN stored_facts f
      ON f.customer_id = g.customer_id AND date_trunc('month', event_date) = month_start
    GROUP BY ALL
), balances AS (
    SELECT *,
           (
               sum(in_usd - out_usd) OVER (PARTITION BY customer_id ORDER BY month_start)
           )::DECIMAL(28, 2) AS closing_usd
    FROM months
)
SELECT b.customer_id, month_start, txn_count,
       (closing_usd - in_usd + out_usd)::DECIMAL(28, 2) AS opening_usd,
       in_usd, out_usd, closing_usd, tier, address, city
FROM balances b
LEFT JOIN stored_dim_customer d
  ON d.customer_id = b.customer_id AND last_day(month_start) BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (
    PARTITION BY b.customer_id, month_start ORDER BY effective_from DESC, customer_sk DESC
) = 1
