-- uses: scd2_replay_feeds
SELECT commit_no, tier, count(*) AS total_rows,
       count(*) FILTER (effective_to >= through) AS current_rows,
       total_rows - current_rows AS historical_rows, max(effective_from) AS latest_from
FROM scd2_replay_feeds
JOIN (
    VALUES (1, DATE '2026-04-01'), (2, DATE '2026-04-16'), (3, DATE '9999-12-31')
) commits (commit_no, through)
  ON effective_from <= through
GROUP BY commit_no, tier
