-- uses: scd2_initial_load
WITH feed AS (
    SELECT customer_id, name, email, address, city, country, tier
    FROM customer_changes
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY change_date DESC, change_id DESC
    ) = 1
), effective AS (
    SELECT f.*
    FROM feed f
    LEFT JOIN scd2_initial_load d ON d.customer_id = f.customer_id
    WHERE d.customer_id IS NULL
       OR (f.tier, f.address, f.city) IS DISTINCT FROM (d.tier, d.address, d.city)
)
SELECT * FROM scd2_initial_load ANTI JOIN effective USING (customer_id)
UNION ALL
SELECT * REPLACE (DATE '2026-04-15' AS effective_to, false AS is_current)
FROM scd2_initial_load SEMI JOIN effective USING (customer_id)
UNION ALL
SELECT sha256('2026-04-16|' || customer_id), *, DATE '2026-04-16', DATE '9999-12-31', true
FROM effective
