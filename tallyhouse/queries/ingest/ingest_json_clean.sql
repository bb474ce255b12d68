-- uses: ranked_copies
SELECT * EXCLUDE (feed, batch_id, amount_usd, copy_rank) FROM ranked_copies WHERE feed = 'lines'
