-- uses: feed_items AS items, findings
SELECT code, severity, event_id, line FROM findings
