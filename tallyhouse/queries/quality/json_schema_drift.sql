-- uses: json_objects
WITH seen AS (
    SELECT source_day, member.key AS field_name,
           CASE json_type(member.value)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (SELECT source_day, unnest(members) AS member FROM json_objects)
)
SELECT field_name, json_type, count(*) AS line_count, min(source_day) AS first_day,
       max(source_day) AS last_day,
       CASE WHEN field_name NOT IN (
                'transaction_id', 'customer_id', 'amount', 'currency', 'transaction_type',
                'merchant_category', 'event_date', 'event_timestamp', 'channel'
            ) THEN 'undeclared'
            WHEN json_type IN ('null', if(field_name = 'amount', 'number', 'string')) THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM seen
GROUP BY field_name, json_type
