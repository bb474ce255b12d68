-- The distinct manifest entries with a parsed day, and zeros for unusable numbers.
SELECT *,
       TRY_CAST(
           nullif(d.y, '0000') || '-' || if(d.m = '', '1', d.m) || '-' || if(d.d = '', '1', d.d)
           AS DATE
       ) AS event_date,
       coalesce(expected_row_count, 0) AS row_count,
       coalesce(bad_records_injected, 0)::BIGINT + coalesce(duplicates_injected, 0) AS loss,
       coalesce(TRY_CAST(expected_sum_amount::VARCHAR AS DECIMAL(28, 2)), 0) AS amount
FROM (
    SELECT *, count(*) AS copies,
           regexp_extract(
               manifest_date,
               '(?s)^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\s\v]*$',
               ['y', 'm', 'd']
           ) AS d
    FROM source_manifest
    GROUP BY ALL
)
