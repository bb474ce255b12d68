-- uses: ranked_copies, chosen_customers, stream_batch_completeness
SELECT t.* EXCLUDE (feed, source_day, batch_id, amount_usd, copy_rank),
       c.name AS customer_name, c.country AS customer_country, c.tier AS customer_tier, t.amount_usd
FROM ranked_copies t
JOIN stream_batch_completeness USING (batch_id)
LEFT JOIN chosen_customers c ON c.customer_id = t.customer_id
WHERE batch_state IN ('complete', 'unannounced')
QUALIFY copy_rank = min(copy_rank) OVER (PARTITION BY transaction_id)
