-- uses: plausible_versions
WITH turns AS (
    SELECT customer_id, effective_from AS change_date, lag(tier) OVER history AS old_tier,
           tier AS new_tier,
           min(effective_from) OVER history AS first_date,
           ['bronze', 'silver', 'gold', 'platinum'] AS ladder
    FROM plausible_versions
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)
    QUALIFY change_date > first_date AND new_tier IS DISTINCT FROM old_tier
)
SELECT customer_id, change_date, (row_number() OVER history)::INT AS change_no, old_tier, new_tier,
       (change_date - coalesce(lag(change_date) OVER history, first_date))::INT AS days_in_old_tier,
       CASE sign(list_position(ladder, new_tier) - list_position(ladder, old_tier))
           WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'other' END AS direction
FROM turns
WINDOW history AS (PARTITION BY customer_id ORDER BY change_date)
