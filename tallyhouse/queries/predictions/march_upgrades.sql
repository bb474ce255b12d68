-- The outcomes that tier_upgrade_propensity predicts.
WITH tiers AS (
    SELECT customer_id, ['bronze', 'silver', 'gold', 'platinum'] AS ladder,
           last(tier ORDER BY effective_from, customer_sk)
               FILTER (DATE '2026-02-28' BETWEEN effective_from AND effective_to) AS february,
           last(tier ORDER BY effective_from, customer_sk)
               FILTER (DATE '2026-03-31' BETWEEN effective_from AND effective_to) AS march
    FROM stored_dim_customer
    GROUP BY customer_id
)
SELECT customer_id, february AS tier,
       (list_position(ladder, march) > list_position(ladder, february)) IS TRUE AS upgraded
FROM tiers
WHERE february IN ('bronze', 'silver', 'gold')
