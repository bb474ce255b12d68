-- uses: enriched_copies
SELECT * EXCLUDE (feed) FROM enriched_copies WHERE feed = 'lines'
