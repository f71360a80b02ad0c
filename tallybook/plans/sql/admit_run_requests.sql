-- uses: runs
WITH screened AS (
    SELECT DISTINCT q.request_no, q.request_key, epoch_us(q.received_at) AS received,
           CASE WHEN q.request_key IS NULL OR length(q.request_key) NOT BETWEEN 8 AND 150
                  OR retry_of IS NULL AND (q.raw_hash IS NULL OR q.scenario IS NULL) THEN 'invalid'
                WHEN retry_of IS NOT NULL AND r.run_id IS NULL THEN 'not_retryable' END AS flaw,
           if(retry_of IS NULL, [q.raw_hash, q.scenario, q.fault, NULL],
              [r.raw_hash, r.scenario, NULL, retry_of]) AS meaning
    FROM run_requests q
    LEFT JOIN runs r ON r.run_id = retry_of AND status IN ('failed', 'cancelled', 'blocked')
), ranked AS (
    SELECT *, first(request_no) OVER earliest AS first_no,
           first(meaning) OVER earliest AS first_meant
    FROM screened WHERE flaw IS NULL
    WINDOW earliest AS (PARTITION BY request_key ORDER BY received, request_no)
)
SELECT request_no,
       CASE WHEN run_id IS NULL AND request_no = first_no THEN 'created'
            WHEN meaning IS NOT DISTINCT FROM
                 if(run_id IS NULL, first_meant, [raw_hash, scenario, fault, parent_id])
            THEN 'existing' ELSE 'refused' END AS outcome,
       run_id AS owner_run_id, if(run_id IS NULL, first_no, NULL) AS owner_request_no
FROM ranked LEFT JOIN runs USING (request_key)
UNION ALL SELECT request_no, flaw, NULL, NULL FROM screened WHERE flaw IS NOT NULL
