-- uses: dedup_latest
SELECT event_date, transaction_type, count(*) AS txn_count,
       count(*) FILTER (channel = 'mobile') AS mobile_count,
       count(*) FILTER (channel = 'web') AS web_count,
       count(*) FILTER (channel = 'branch') AS branch_count,
       count(*) FILTER (channel = 'atm') AS atm_count,
       count(channel) - mobile_count - web_count - branch_count - atm_count AS other_count,
       count(*) - count(channel) AS missing_count,
       (mobile_count + web_count) / nullif(count(channel), 0) AS digital_share
FROM dedup_latest
GROUP BY event_date, transaction_type
