-- uses: dedup_latest, scd2_replay_feeds
SELECT transaction_id, t.customer_id, event_date, amount, effective_from AS version_from,
       tier AS tier_at_event
FROM dedup_latest t
LEFT JOIN scd2_replay_feeds d
  ON d.customer_id = t.customer_id AND event_date BETWEEN effective_from AND effective_to
