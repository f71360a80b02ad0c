-- uses: feed_items AS items, judged
WITH conflicts AS (
    SELECT * FROM judged WHERE fate = 'conflicting'
), members AS (
    SELECT source, event_id, line, m.key AS field,
           if(m.key = 'occurred_at', to_json(occurred_at), m.value) AS held
    FROM conflicts, json_each(doc) m WHERE m.key NOT IN ('ingested_at', 'payload')
    UNION ALL
    SELECT source, event_id, line, 'payload.' || m.key, m.value
    FROM conflicts, json_each(doc, '$.payload') m WHERE m.key <> 'currency' OR currency IS NULL
    UNION ALL
    SELECT source, event_id, line, 'payload.currency', to_json(currency)
    FROM conflicts WHERE currency IS NOT NULL
), flattened AS (
    SELECT source, event_id, line, field, list((fullkey, type, atom) ORDER BY fullkey) AS nodes
    FROM members, json_tree(coalesce(held, 'null')) GROUP BY ALL
), sizes AS (
    SELECT source, event_id, count(*) AS deliveries, count(DISTINCT content) AS variants
    FROM conflicts GROUP BY ALL
), differing AS (
    SELECT source, event_id, field FROM flattened JOIN sizes USING (source, event_id)
    GROUP BY source, event_id, field, deliveries
    HAVING count(DISTINCT nodes) > 1 OR count(*) < deliveries
)
SELECT line, source, event_id, deliveries, variants,
       min(line) OVER (PARTITION BY content) AS variant_line,
       (SELECT string_agg(field, ',' ORDER BY field) FROM differing d
        WHERE d.source = c.source AND d.event_id = c.event_id) AS differing_fields
FROM conflicts c JOIN sizes USING (source, event_id)
