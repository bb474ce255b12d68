-- uses: scd2_replay_feeds
SELECT * FROM scd2_replay_feeds
