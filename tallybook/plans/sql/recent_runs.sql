-- uses: runs
SELECT run_id, (row_number() OVER (ORDER BY created_at DESC, run_id DESC))::INT AS position,
       scenario, status, created_at, input_count, raw_hash, parent_id, steps[-1].name AS last_step,
       (SELECT count(*) FROM runs child WHERE child.parent_id = r.run_id) AS retries
FROM runs r QUALIFY position <= 50
