-- uses: feed_items AS items, deliveries, accepted
SELECT source, event_id, if(line IS NULL, 'conflict', 'accepted') AS state, deliveries,
       line AS input_line, event_type, occurred_at
FROM (SELECT source, event_id, count(*) AS deliveries FROM deliveries GROUP BY ALL)
LEFT JOIN accepted USING (source, event_id)
