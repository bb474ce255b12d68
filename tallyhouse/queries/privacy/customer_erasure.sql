-- uses: ingest_json_quarantine
WITH due AS (
    SELECT coalesce(list(DISTINCT customer_id), []) AS ids
    FROM erasure_requests
    WHERE request_date <= DATE '2026-04-30' AND customer_id IS NOT NULL
), stores AS (
    SELECT 'dimension' AS store, customer_sk AS record_id, customer_id, name, email, address, city,
           country, tier
    FROM stored_dim_customer
    UNION ALL BY NAME
    SELECT 'facts' AS store, transaction_id AS record_id, customer_id, customer_name AS name,
           customer_country AS country, customer_tier AS tier, amount, amount_usd
    FROM stored_facts
    UNION ALL BY NAME
    SELECT 'quarantine' AS store, transaction_id AS record_id, customer_id, amount, raw_line
    FROM ingest_json_quarantine
    UNION ALL BY NAME
    SELECT 'rejects' AS store, change_id::VARCHAR AS record_id, * EXCLUDE (change_id, change_date)
    FROM customer_changes
    WHERE customer_id IS NULL OR change_date <= DATE '2026-04-01'
), judged AS (
    SELECT stores.*,
           coalesce(
               list_contains(ids, customer_id),
               list_has_any(ids, string_split(raw_line, '"')[2:-2]),
               false
           ) AS erased
    FROM stores, due
)
SELECT * REPLACE (
    if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
    if(erased, NULL, address) AS address, if(erased, NULL, city) AS city,
    if(erased, NULL, country) AS country, if(erased, NULL, raw_line) AS raw_line
)
FROM judged
