-- uses: verdicts
SELECT * EXCLUDE (feed, raw_line, is_corrupt) FROM verdicts WHERE feed = 'table'
