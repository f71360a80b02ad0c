-- uses: runs, files
WITH published AS (
    SELECT run_id, raw_hash, doc, 'snapshots/' || run_id || '/' AS home,
           coalesce(json_type(doc, '$.artifacts') = 'OBJECT' AND
                    len([t FOR t IN json_type(doc, '$.artifacts.*') IF t <> 'VARCHAR']) = 0,
                    false) AS usable
    FROM runs LEFT JOIN files ON path = 'snapshots/' || run_id || '/manifest.json'
    WHERE status = 'published'
), listed AS (
    SELECT run_id, home || a.key AS path, a.value ->> '$' AS expected, NULL AS verdict
    FROM published, json_each(doc, '$.artifacts') a WHERE usable
), wanted AS (
    SELECT * FROM listed
    UNION ALL SELECT run_id, 'raw/' || raw_hash || '.json', raw_hash, NULL FROM published
    UNION ALL SELECT run_id, home || 'manifest.json', NULL, 'no_manifest'
              FROM published WHERE NOT usable
    UNION ALL SELECT run_id, path, NULL, 'unlisted'
              FROM published JOIN files ON folder = run_id AND area = 'snapshots'
              WHERE usable AND name <> 'manifest.json' AND path NOT IN (SELECT path FROM listed)
)
SELECT run_id, path, expected, sha256 AS observed,
       coalesce(verdict, CASE WHEN sha256 IS NULL THEN 'missing' WHEN sha256 = expected THEN 'ok'
                              ELSE 'mismatch' END) AS result
FROM wanted LEFT JOIN files USING (path)
