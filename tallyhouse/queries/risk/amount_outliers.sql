WITH quartiles AS (
    SELECT merchant_category, list(amount_usd ORDER BY amount_usd) AS amounts,
           amounts[ceil(count(*) / 4)::BIGINT] AS q1, amounts[ceil(3 * count(*) / 4)::BIGINT] AS q3,
           (q3 + 3 * (q3::DECIMAL(24, 2) - q1))::DECIMAL(28, 2) AS fence
    FROM stored_facts
    GROUP BY merchant_category
)
SELECT transaction_id, f.merchant_category, amount_usd, q1, q3, fence
FROM stored_facts f
JOIN quartiles q ON q.merchant_category IS NOT DISTINCT FROM f.merchant_category
WHERE amount_usd > fence
