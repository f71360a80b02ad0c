SELECT 'feed' AS batch, line, regexp_replace(coalesce(raw, ''), '[\r\n]', ' ', 'g') AS raw
FROM event_feed
