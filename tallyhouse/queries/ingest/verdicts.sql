-- The rows of both feeds with their parsed date and time and their reasons for rejection.
-- uses: decoded_lines
WITH feeds AS (
    SELECT 'table' AS feed, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'lines' AS feed, * FROM decoded_lines
), pieces AS (
    SELECT *,
           regexp_extract(
               event_date,
               '(?s)^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\s\v]*$',
               ['y', 'm', 'd']
           ) AS d,
           regexp_extract(
               event_timestamp,
               '^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)'
                   || '(?:[ T]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?'
                   || '(?:Z|([+-])(\d\d):?(\d\d)?)?)?)?)?[\s\v]*$',
               ['y', 'm', 'd', 'hh', 'mm', 'ss', 'fraction', 'sign', 'off_hh', 'off_mm']
           ) AS t
    FROM feeds
), parsed AS (
    SELECT * EXCLUDE (d, t),
           TRY_CAST(
               nullif(d.y, '0000') || '-' || if(d.m = '', '1', d.m) || '-' || if(d.d = '', '1', d.d)
               AS DATE
           ) AS parsed_date,
           TRY_CAST(
               nullif(t.y, '0000') || '-' || if(t.m = '', '1', t.m) || '-' || if(t.d = '', '1', t.d)
               AS DATE
           )
           + to_seconds(('0' || t.hh)::INT * 3600 + ('0' || t.mm)::INT * 60 + ('0' || t.ss)::INT)
           + to_microseconds(rpad(t.fraction, 6, '0')::INT)
           + to_minutes(
               (('0' || t.off_hh)::INT * 60 + ('0' || t.off_mm)::INT) * if(t.sign = '-', 1, -1)
           ) AS parsed_timestamp
    FROM pieces
)
SELECT *,
       CASE WHEN is_corrupt THEN 'corrupt' ELSE concat_ws(',',
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' END,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN amount IS NULL THEN 'null_amount' END,
           CASE WHEN amount <= 0 THEN 'nonpositive_amount' END,
           CASE WHEN (currency IN ('USD', 'EUR', 'GBP', 'INR')) IS NOT TRUE THEN 'bad_currency' END,
           CASE WHEN (transaction_type IN ('deposit', 'withdrawal', 'transfer', 'payment'))
                IS NOT TRUE THEN 'bad_type' END,
           CASE WHEN parsed_date IS NULL THEN 'bad_date' END,
           CASE WHEN parsed_date > DATE '2026-04-30' THEN 'future_date' END
       ) END AS reject_reasons,
       reject_reasons = '' AS is_valid
FROM parsed
