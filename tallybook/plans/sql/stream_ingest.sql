-- uses: feed_items AS items, deliveries
SELECT line, if(source IS NULL, 'quarantine', 'valid') AS destination, source, event_id, event_type,
       occurred_at, ingested_at
FROM items LEFT JOIN deliveries USING (line)
