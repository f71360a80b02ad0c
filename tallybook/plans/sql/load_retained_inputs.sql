-- uses: runs, files
WITH inputs AS (
    SELECT DISTINCT raw_hash, doc,
           CASE WHEN content IS NULL THEN 'missing' WHEN sha256 <> raw_hash THEN 'mismatch'
                WHEN json_array_length(doc) > 0 THEN 'verified' ELSE 'no_items' END AS status
    FROM runs LEFT JOIN files ON path = 'raw/' || raw_hash || '.json'
)
SELECT raw_hash, e.key::BIGINT + 1 AS line, status,
       if(json_type(e.value, '$.event_id') = 'VARCHAR', e.value ->> '$.event_id', NULL) AS event_id
FROM (FROM inputs WHERE status = 'verified'), json_each(doc) e
UNION ALL SELECT raw_hash, 0, status, NULL FROM inputs WHERE status <> 'verified'
