-- uses: feed_items AS items, fields, deliveries
WITH members AS (
    SELECT line, 'envelope' AS place, 'envelope' AS part, m.key AS path, m.key, m.type, m.value
    FROM deliveries, json_each(doc) m
    UNION ALL
    SELECT line, 'payload', 'payload', m.key, m.key, m.type, m.value
    FROM deliveries, json_each(doc, '$.payload') m
    UNION ALL
    SELECT line, 'line', 'payload', 'lines[1].' || m.key, m.key, m.type, m.value
    FROM deliveries, json_each(doc, '$.payload.lines') e, json_each(e.value) m
    WHERE lines IS NOT NULL
)
SELECT event_type, place, key AS field,
       CASE WHEN regexp_full_match(value, '-?\d+') THEN 'integer' WHEN type = 'DOUBLE' THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(DISTINCT line) AS deliveries, min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen
FROM members ANTI JOIN fields USING (line, part, path) JOIN deliveries USING (line)
GROUP BY ALL
