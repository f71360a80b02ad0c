-- uses: feed_items AS items, deliveries
SELECT line, source, event_id, min(line) OVER (PARTITION BY content) AS first_line FROM deliveries
