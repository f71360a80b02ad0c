-- uses: feed_items AS items, deliveries
SELECT * EXCLUDE (batch, raw, doc, content) FROM deliveries
