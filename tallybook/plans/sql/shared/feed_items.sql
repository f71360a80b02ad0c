SELECT 'feed' AS batch, line, raw FROM event_feed
