-- The non-blank lines, with the members of those that are one JSON object.
-- Of a repeated key the last counts.
SELECT line_id, source_day, raw_line, is_object,
       list_filter(
           list_transform(
               range(1, len(keys) + 1),
               lambda i: {
                   key: keys[i], value: vals[i], last: NOT list_contains(keys[i + 1:], keys[i])
               }
           ),
           lambda member: member.last
       ) AS members
FROM (
    SELECT *,
           CASE WHEN is_object THEN json_keys(raw_line) END AS keys,
           CASE WHEN is_object THEN json_extract(raw_line, '$.*') END AS vals
    FROM (
        SELECT *,
               -- DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not.
               json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
               AND NOT regexp_matches(
                   regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
               ) AS is_object
        FROM raw_json_lines
        WHERE regexp_matches(raw_line, '[^\s\v]')
    )
)
