-- uses: feed_items AS items, accepted
SELECT source, event_id, event_type, entity_id, occurred_at, ingested_at, line AS input_line
FROM accepted
