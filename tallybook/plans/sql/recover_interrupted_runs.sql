-- uses: runs
SELECT run_id, r.status = 'running' AS recovered, if(recovered, 'failed', r.status) AS status,
       if(recovered, TIMESTAMP '2025-07-02', r.updated_at) AS updated_at,
       r.status IN ('running', 'failed', 'cancelled', 'blocked') AS retryable,
       if(r.status = 'queued',
          row_number() OVER (PARTITION BY r.status ORDER BY created_at, run_id),
          NULL) AS queue_position
FROM runs r
