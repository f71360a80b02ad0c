-- uses: runs
WITH RECURSIVE reached AS (
    SELECT run_id, run_id AS root_id, 0::BIGINT AS depth FROM runs
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, root_id, depth + 1 FROM reached JOIN runs ON parent_id = reached.run_id
), families AS (
    SELECT root_id, count(*) AS family_runs,
           first(run_id ORDER BY updated_at, run_id) FILTER (status = 'published')
               AS published_run_id
    FROM reached JOIN runs USING (run_id) GROUP BY root_id
)
SELECT run_id, root_id, depth, family_runs, published_run_id
FROM runs LEFT JOIN reached USING (run_id) LEFT JOIN families USING (root_id)
