-- uses: runs, files
WITH judged AS (
    SELECT *, is_active OR status IN ('queued', 'running')
              OR updated_at >= max(updated_at) OVER () - INTERVAL 720 HOURS AS retained
    FROM runs
), owners AS (
    SELECT path, retained, area = 'snapshots' AND status <> 'published' AS stray
    FROM files JOIN judged ON folder = run_id AND area <> 'raw'
    UNION ALL
    SELECT path, retained, false FROM files JOIN judged ON path = 'raw/' || raw_hash || '.json'
)
SELECT path, CASE WHEN bool_or(retained) THEN 'keep'
                  WHEN count(retained) = 0 OR bool_or(stray) THEN 'review'
                  ELSE 'expire' END AS action,
       count(retained) AS runs, bytes
FROM files LEFT JOIN owners USING (path) GROUP BY path, bytes
