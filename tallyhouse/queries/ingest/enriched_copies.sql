-- The kept copies of both feeds as fact rows.
-- uses: ranked_copies, chosen_customers
SELECT t.* EXCLUDE (source_day, batch_id, amount_usd, copy_rank),
       c.name AS customer_name, c.country AS customer_country, c.tier AS customer_tier, t.amount_usd
FROM ranked_copies t
LEFT JOIN chosen_customers c ON c.customer_id = t.customer_id
WHERE copy_rank = 1
