-- One stored version per customer and start date, of those that do not end before they start.
SELECT * FROM stored_dim_customer
WHERE effective_to >= effective_from
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, effective_from)
