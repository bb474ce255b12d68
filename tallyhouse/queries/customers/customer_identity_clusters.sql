WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(address, ' ')), '') AS address,
           nullif(lower(trim(city, ' ')), '') AS city
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (address, city)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, target FROM reach JOIN links ON source = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
