-- uses: runs, files, reports
SELECT run_id, name AS artifact, sha256, bytes, raw_hash, fingerprint AS business_fingerprint
FROM reports JOIN runs USING (run_id) JOIN files ON folder = run_id AND files.area = reports.area
WHERE reports.area = 'staging' AND can_publish AND fingerprint IS NOT NULL
QUALIFY NOT bool_or(content IS NULL OR name = 'manifest.json') OVER (PARTITION BY run_id)
