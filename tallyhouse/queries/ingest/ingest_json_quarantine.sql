-- uses: verdicts
SELECT * EXCLUDE (feed, batch_id, is_corrupt, parsed_date, parsed_timestamp, is_valid)
FROM verdicts
WHERE feed = 'lines' AND NOT is_valid
