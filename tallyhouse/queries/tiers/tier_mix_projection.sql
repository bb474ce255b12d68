WITH RECURSIVE ladder AS (
    SELECT unnest(['bronze', 'silver', 'gold', 'platinum']) AS tier
), in_force AS (
    SELECT customer_id, step, tier
    FROM stored_dim_customer
    JOIN (
        VALUES (1, DATE '2025-12-31'), (2, DATE '2026-01-31'), (3, DATE '2026-02-28'),
        (4, DATE '2026-03-31')
    ) ends (step, day)
      ON day BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, step ORDER BY effective_from DESC, customer_sk DESC
    ) = 1
), seen AS (
    SELECT * FROM in_force SEMI JOIN ladder USING (tier)
), moves AS (
    SELECT a.tier AS source, b.tier AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS chance
    FROM seen a JOIN seen b ON b.customer_id = a.customer_id AND b.step = a.step + 1
    GROUP BY a.tier, b.tier
), chain AS (
    SELECT * FROM moves
    UNION ALL
    SELECT tier, tier, (tier NOT IN (SELECT source FROM moves))::INT FROM ladder
), mix AS (
    SELECT 0 AS months_ahead, tier, (count(*) FILTER (step = 4))::DOUBLE AS expected_customers
    FROM ladder LEFT JOIN seen USING (tier)
    GROUP BY tier
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM mix JOIN chain ON source = tier
    WHERE months_ahead < 24
    GROUP BY months_ahead, target
)
SELECT * FROM mix
