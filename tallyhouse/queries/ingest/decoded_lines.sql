-- The transaction fields of every non-blank line.
-- uses: json_objects
WITH texts AS (
    SELECT *,
           map_from_entries(list_transform(members, lambda m: (m.key, m.value ->> '$'))) AS field,
           regexp_extract_all(raw_line, '"amount"\s*:\s*([-+.\deE]+)', 1) AS numerals
    FROM json_objects
), amounts AS (
    -- DuckDB reads a JSON number as a double, so its exact digits are taken from the line.
    SELECT *,
           list_filter(
               numerals, lambda n: TRY_CAST(n AS DOUBLE) = TRY_CAST(field['amount'] AS DOUBLE)
           )[-1] AS numeral,
           CASE WHEN regexp_full_match(field['amount'], '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(coalesce(numeral, field['amount']) AS DECIMAL(18, 2)) END AS amount
    FROM texts
)
SELECT field['transaction_id'] AS transaction_id, field['customer_id'] AS customer_id, amount,
       field['currency'] AS currency, field['transaction_type'] AS transaction_type,
       field['merchant_category'] AS merchant_category, field['event_date'] AS event_date,
       field['event_timestamp'] AS event_timestamp, field['channel'] AS channel,
       source_day, raw_line,
       NOT is_object OR (field['amount'] IS NOT NULL AND amount IS NULL) AS is_corrupt
FROM amounts
