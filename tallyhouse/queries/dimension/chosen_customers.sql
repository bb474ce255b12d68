-- One record of the extract per customer id.
SELECT * FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST,
             city DESC NULLS LAST, country DESC NULLS LAST, tier DESC NULLS LAST
) = 1
