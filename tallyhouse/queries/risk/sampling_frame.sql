-- The facts that audit_sample draws from, each with the quota of its stratum.
SELECT transaction_id, event_date, currency, amount_usd, amount_usd >= 10000 AS is_large,
       count(*) OVER (PARTITION BY event_date, currency, amount_usd >= 10000) AS stratum_rows,
       if(is_large, stratum_rows, ceil(stratum_rows / 100)) AS quota, NOT is_large AS is_optional
FROM stored_facts
