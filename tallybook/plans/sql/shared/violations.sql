-- uses: documents, fields
SELECT batch, line, part, path, if(json_kind IS NULL, 'missing', 'invalid') AS problem, kind AS rule
FROM fields WHERE NOT allowed
UNION ALL
SELECT batch, line, 'envelope', '$', 'invalid', 'object' FROM documents WHERE doc IS NULL
UNION ALL
SELECT batch, line, 'payload', 'lines', 'repeated_sku', 'unique_skus'
FROM fields JOIN documents USING (batch, line)
WHERE allowed AND path LIKE 'lines[%].sku' AND (doc ->> 'event_type') = 'order.accepted'
GROUP BY batch, line HAVING count(*) > count(DISTINCT text)
