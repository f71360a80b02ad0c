-- uses: feed_items AS items, daily
SELECT * EXCLUDE (batch) FROM daily
