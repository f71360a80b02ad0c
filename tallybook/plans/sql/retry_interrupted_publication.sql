-- uses: batch_outcomes
WITH attempts AS (
    SELECT attempt, batch, parent_attempt, net_cents,
           if(attempt = 2 AND status = 'published', 'failed', status) AS status
    FROM (VALUES (1, 'b1', NULL), (2, 'b4', NULL), (3, 'b4', 2)) t(attempt, batch, parent_attempt)
    JOIN batch_outcomes USING (batch)
)
SELECT attempt, batch, status, parent_attempt,
       max(attempt) FILTER (status = 'published') OVER so_far AS active_attempt,
       arg_max(net_cents, attempt) FILTER (status = 'published') OVER so_far AS active_net_cents,
       count(*) FILTER (status = 'failed') OVER so_far AS orphans
FROM attempts WINDOW so_far AS (ORDER BY attempt)
