SELECT transaction_id, f.customer_id, event_date, amount_usd, customer_sk, tier AS tier_at_event,
       CASE WHEN customer_sk IS NOT NULL THEN 'matched'
            WHEN f.customer_id IN (SELECT customer_id FROM stored_dim_customer) THEN 'no_version'
            ELSE 'unknown_customer' END AS match_kind
FROM stored_facts f
LEFT JOIN stored_dim_customer d
  ON d.customer_id = f.customer_id AND event_date BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY effective_from DESC, customer_sk DESC
) = 1
