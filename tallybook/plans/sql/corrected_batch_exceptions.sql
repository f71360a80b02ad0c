-- uses: items_before_and_after AS items, findings
WITH common AS (
    SELECT code, event_id, line FROM findings WHERE batch = 'before'
    INTERSECT ALL SELECT code, event_id, line FROM findings WHERE batch = 'after'
)
SELECT code, count(*) FILTER (batch = 'before') AS before_count,
       count(*) FILTER (batch = 'after') AS after_count,
       count(*) FILTER (batch = 'both') AS remaining,
       before_count - remaining AS resolved, after_count - remaining AS introduced
FROM (SELECT code, batch FROM findings UNION ALL SELECT code, 'both' FROM common)
GROUP BY code
