-- uses: typed_accepted AS accepted, event_findings, waiting
-- An event without a finding of its own leaves one pass after the last of its prerequisites.
WITH RECURSIVE first_pass AS (
    SELECT event_type, line, entity_id, 1 AS round_no,
           string_agg(DISTINCT code, ',' ORDER BY code) AS codes
    FROM event_findings JOIN accepted USING (event_type, line)
    WHERE event_type NOT LIKE 'stock.%' GROUP BY ALL
), gone AS (
    SELECT * FROM first_pass
    UNION
    SELECT w.event_type, w.line, w.entity_id, round_no + 1, w.code
    FROM (SELECT * FROM waiting ANTI JOIN first_pass USING (event_type, line)) w
    JOIN gone g ON g.entity_id = w.missing_id
     AND g.event_type = if(w.code = 'missing_order', 'order.accepted', 'payment.captured')
)
SELECT * FROM gone
