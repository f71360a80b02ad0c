-- uses: feed_items AS items, deliveries
SELECT source, date_trunc('hour', ingested_at) AS window_start, count(*) AS deliveries,
       count(*) FILTER (ingested_at - occurred_at > INTERVAL 24 HOURS) AS late,
       count(*) FILTER (ingested_at < occurred_at) AS early,
       min(occurred_at) AS oldest_occurred_at, max(occurred_at) AS newest_occurred_at
FROM deliveries GROUP BY ALL
