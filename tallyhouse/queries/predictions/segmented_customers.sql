-- The customers that customer_segments groups.
SELECT customer_id, count(*) AS txn_count
FROM stored_facts
WHERE merchant_category IN (
    'retail', 'grocery', 'restaurant', 'travel', 'entertainment',
    'utilities', 'healthcare', 'education', 'bank_transfer', 'atm'
)
GROUP BY customer_id
