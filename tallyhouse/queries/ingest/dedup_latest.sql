-- uses: ranked_copies
SELECT * EXCLUDE (feed, amount_usd, copy_rank)
FROM ranked_copies
WHERE feed = 'table' AND copy_rank = 1
