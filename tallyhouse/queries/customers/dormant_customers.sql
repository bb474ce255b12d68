WITH on_the_books AS (
    SELECT customer_id, tier, country
    FROM stored_dim_customer
    WHERE DATE '2026-03-31' BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC
    ) = 1
)
SELECT c.customer_id, tier, country, count(transaction_id) AS past_txns,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS past_usd, max(event_date) AS last_event_date,
       (DATE '2026-03-31' - max(event_date))::INT AS idle_days
FROM on_the_books c
LEFT JOIN stored_facts f ON f.customer_id = c.customer_id AND event_date <= DATE '2026-03-31'
GROUP BY ALL
HAVING count(*) FILTER (event_date >= DATE '2026-03-02') = 0
