-- uses: documents
-- Every field that the format asks of each object, with its value and whether that is allowed.
WITH format(types, place, name, kind, low, high) AS (VALUES
    ('', 'envelope', 'source', 'identifier', NULL, NULL),
    ('', 'envelope', 'event_id', 'identifier', NULL, NULL),
    ('', 'envelope', 'entity_id', 'identifier', NULL, NULL),
    ('', 'envelope', 'event_type', 'enum', NULL, NULL),
    ('', 'envelope', 'schema_version', 'schema_version', 1, 1),
    ('', 'envelope', 'occurred_at', 'timestamp', NULL, NULL),
    ('', 'envelope', 'ingested_at', 'timestamp', NULL, NULL),
    ('', 'envelope', 'payload', 'object', NULL, NULL),
    ('order', 'payload', 'customer_id', 'identifier', NULL, NULL),
    ('order|payment|refund', 'payload', 'currency', 'enum', NULL, NULL),
    ('order|shipment', 'payload', 'lines', 'line_count', 1, 100),
    ('payment|refund|shipment', 'payload', 'order_id', 'identifier', NULL, NULL),
    ('payment|refund', 'payload', 'amount_cents', 'integer', 1, 1000000000),
    ('refund', 'payload', 'payment_id', 'identifier', NULL, NULL),
    ('stock|product', 'payload', 'sku', 'identifier', NULL, NULL),
    ('received', 'payload', 'quantity', 'integer', 1, 1000000000),
    ('adjusted', 'payload', 'quantity', 'integer', -1000000000, 1000000000),
    ('adjusted', 'payload', 'reason', 'text_length', 1, 250),
    ('product', 'payload', 'name', 'text_length', 1, 120),
    ('product', 'payload', 'category', 'text_length', 1, 80),
    ('product', 'payload', 'unit_price_cents', 'integer', 0, 1000000000),
    ('order|shipment', 'element', '', 'object', NULL, NULL),
    ('order|shipment', 'line', '.sku', 'identifier', NULL, NULL),
    ('order|shipment', 'line', '.quantity', 'integer', 1, 1000000000),
    ('order', 'line', '.unit_price_cents', 'integer', 0, 1000000000)
), objects AS (
    SELECT batch, line, doc, doc ->> 'event_type' AS event_type,
           event_type IN ('order.accepted', 'payment.captured', 'refund.issued', 'shipment.sent',
                          'stock.received', 'stock.adjusted', 'product.updated') AS known
    FROM documents WHERE doc IS NOT NULL
), payloads AS (
    SELECT * FROM objects WHERE known AND json_type(doc, '$.payload') = 'OBJECT'
), elements AS (
    SELECT payloads.*, format('$.payload.lines[{}]', i) AS home, format('lines[{}]', i + 1) AS label
    FROM payloads, unnest(range(json_array_length(doc, '$.payload.lines')::BIGINT)) AS places(i)
    WHERE json_array_length(doc, '$.payload.lines') <= 100
), places AS (
    SELECT *, '$.' AS home, '' AS label, 'envelope' AS place FROM objects
    UNION ALL SELECT *, '$.payload.', '', 'payload' FROM payloads
    UNION ALL SELECT *, 'element' FROM elements
    UNION ALL SELECT *, 'line' FROM elements WHERE json_type(doc, home) = 'OBJECT'
), found AS (
    SELECT batch, line, known, kind, low, high, label || name AS path,
           if(place = 'envelope', place, 'payload') AS part,
           json_type(doc, home || name) AS json_kind,
           json_extract_string(doc, home || name) AS text,
           json_array_length(doc, home || name) AS size,
           regexp_extract(
               if(kind = 'timestamp', text, NULL),
               '^(\d{4}-\d\d-\d\d)[Tt ](\d\d:\d\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?'
                   || '(?:[Zz]|([+-])(\d\d):?([0-5]\d))$',
               ['day', 'clock', 'second', 'fraction', 'sign', 'hours', 'minutes']) AS t
    FROM places JOIN format USING (place)
    WHERE regexp_matches(coalesce(event_type, ''), types)
), timed AS (
    SELECT *, 60 * ('0' || t.hours)::INT + ('0' || t.minutes)::INT AS shift,
           try_strptime(format('{} {}:{}.{}', t.day, t.clock, lpad(t.second, 2, '0'),
                               rpad(t.fraction, 6, '0')), '%Y-%m-%d %H:%M:%S.%f')
               - to_minutes(if(t.sign = '-', -shift, shift)) AS instant
    FROM found
)
SELECT batch, line, part, path, kind, json_kind, text, instant, coalesce(CASE
    WHEN path = 'event_type' THEN known
    WHEN path = 'currency' THEN json_kind IS NULL OR text = 'USD'
    WHEN kind = 'identifier'
        THEN json_kind = 'VARCHAR' AND regexp_full_match(text, '[A-Za-z0-9_.:-]{1,100}')
    WHEN kind = 'text_length' THEN json_kind = 'VARCHAR' AND length(text) BETWEEN low AND high
    WHEN kind = 'timestamp' THEN instant IS NOT NULL AND shift <= 18 * 60 AND t.day >= '0001'
    WHEN kind = 'object' THEN json_kind = 'OBJECT'
    WHEN kind = 'line_count' THEN size BETWEEN low AND high
    ELSE json_kind LIKE '%BIGINT' AND try_cast(text AS HUGEINT) BETWEEN low AND high
    END, false) AS allowed
FROM timed
