-- uses: files, runs
SELECT folder, status AS run_status, count(*) AS files, sum(bytes)::BIGINT AS bytes,
       max(modified_at) AS last_modified_at
FROM files LEFT JOIN runs ON folder = run_id
WHERE area = 'snapshots' AND status IS DISTINCT FROM 'published'
GROUP BY ALL
