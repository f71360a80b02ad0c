-- uses: batch_outcomes
WITH ended AS (
    SELECT run_no, batch, coalesce(forced, status) AS status, parent_run_no, input_count, net_cents
    FROM (VALUES (1, 'b1', 'failed', NULL), (2, 'b4', NULL, NULL), (3, 'b5', 'cancelled', NULL),
                 (4, 'b1', NULL, 1)) t(run_no, batch, forced, parent_run_no)
    JOIN batch_outcomes USING (batch)
)
SELECT * REPLACE (if(status = 'published', net_cents, NULL) AS net_cents),
       run_no IS NOT DISTINCT FROM max(run_no) FILTER (status = 'published') OVER () AS is_active
FROM ended
