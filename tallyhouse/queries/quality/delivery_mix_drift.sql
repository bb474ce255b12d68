-- uses: dedup_latest
WITH sides AS (
    SELECT false AS is_new, currency, transaction_type, merchant_category FROM stored_facts
    UNION ALL
    SELECT true, currency, transaction_type, merchant_category FROM dedup_latest
), counts AS (
    SELECT column_name, column_value, count(*) FILTER (NOT is_new) AS base_count,
           count(*) FILTER (is_new) AS new_count
    FROM sides UNPIVOT INCLUDE NULLS (
        column_value FOR column_name IN (currency, transaction_type, merchant_category)
    )
    GROUP BY ALL
), shares AS (
    SELECT *,
           (base_count + 1) / sum(base_count + 1) OVER (PARTITION BY column_name) AS base_share,
           (new_count + 1) / sum(new_count + 1) OVER (PARTITION BY column_name) AS new_share,
           (new_share - base_share) * ln(new_share / base_share) AS drift
    FROM counts
)
SELECT *, sum(drift) OVER (PARTITION BY column_name) AS column_drift FROM shares
