-- uses: chosen_customers
SELECT sha256('2026-04-01|' || customer_id) AS customer_sk, *,
       DATE '2026-04-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current
FROM chosen_customers
