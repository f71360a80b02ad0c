-- uses: documents, fields, violations
-- Valid items. `content` lists every JSON node by its path, so spelling and key order drop out.
WITH valid AS (
    SELECT * FROM documents ANTI JOIN violations USING (batch, line)
), listed AS (
    SELECT batch, line, map_from_entries(list((path, text))) AS f,
           max(instant) FILTER (path = 'occurred_at') AS occurred_at,
           max(instant) FILTER (path = 'ingested_at') AS ingested_at
    FROM fields SEMI JOIN valid USING (batch, line) GROUP BY ALL
), nodes AS (
    SELECT batch, line, list(concat(fullkey, '=', type, atom) ORDER BY fullkey) AS nodes
    FROM valid, json_tree(doc)
    WHERE fullkey NOT IN ('$.occurred_at', '$.ingested_at')
      AND NOT (fullkey = '$.payload.currency'
               AND regexp_matches(doc ->> 'event_type', 'order|payment|refund'))
    GROUP BY ALL
)
SELECT batch, line, raw, doc, f['source'] AS source, f['event_id'] AS event_id,
       f['event_type'] AS event_type, f['entity_id'] AS entity_id, occurred_at, ingested_at,
       f['customer_id'] AS customer_id, f['order_id'] AS order_id, f['payment_id'] AS payment_id,
       f['amount_cents']::BIGINT AS amount_cents,
       if(map_contains(f, 'currency'), 'USD', NULL) AS currency,
       f['sku'] AS sku, f['quantity']::BIGINT AS quantity, f['reason'] AS reason, f['name'] AS name,
       f['category'] AS category, f['unit_price_cents']::BIGINT AS unit_price_cents,
       [{sku: f[format('lines[{}].sku', i)],
         quantity: f[format('lines[{}].quantity', i)]::BIGINT,
         unit_price_cents: f[format('lines[{}].unit_price_cents', i)]::BIGINT}
        FOR i IN generate_series(1, json_array_length(f['lines'])::BIGINT)] AS lines,
       concat(occurred_at, nodes::VARCHAR) AS content
FROM valid JOIN listed USING (batch, line) JOIN nodes USING (batch, line)
