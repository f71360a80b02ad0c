-- uses: feed_items AS items, rejects
SELECT line, event_id, 'invalid_schema' AS code, 'quarantined' AS severity FROM rejects
