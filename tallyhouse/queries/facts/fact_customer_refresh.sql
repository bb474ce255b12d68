-- uses: chosen_customers
SELECT transaction_id, f.customer_id, event_date, amount_usd,
       if(c.customer_id IS NULL, f.customer_name, c.name) AS customer_name,
       if(c.customer_id IS NULL, f.customer_country, c.country) AS customer_country,
       if(c.customer_id IS NULL, f.customer_tier, c.tier) AS customer_tier,
       c.customer_id IS NOT NULL
           AND (c.name, c.country, c.tier)
               IS DISTINCT FROM (f.customer_name, f.customer_country, f.customer_tier) AS changed
FROM stored_facts f
LEFT JOIN chosen_customers c ON c.customer_id = f.customer_id
