-- uses: feed_items AS items, fields, judged
WITH senders AS (
    SELECT line, text AS sender FROM fields WHERE path = 'source' AND allowed
), counted AS (
    SELECT line, fate, count(*) OVER (PARTITION BY source, event_id) AS copies FROM judged
)
SELECT coalesce(sender, '(unknown)') AS source, count(*) AS deliveries,
       count(*) FILTER (fate IS NULL) AS invalid,
       count(*) FILTER (fate = 'conflicting') AS conflicting,
       count(*) FILTER (fate = 'accepted') AS accepted,
       count(*) FILTER (fate = 'replay') AS replays,
       coalesce(max(copies), 0) AS max_deliveries
FROM items LEFT JOIN senders USING (line) LEFT JOIN counted USING (line)
GROUP BY ALL
