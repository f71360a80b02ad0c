-- uses: batch_outcomes, accepted
WITH bases AS (
    SELECT batch, (SELECT max(batch) FROM batch_outcomes
                   WHERE batch < b.batch AND status = 'published' AND input_count > 0) AS base_batch
    FROM batch_outcomes b WHERE input_count > 0
), earlier AS (
    SELECT accepted.* REPLACE (bases.batch AS batch)
    FROM bases JOIN accepted ON accepted.batch = base_batch
)
SELECT batch, source, event_id, base_batch,
       CASE WHEN a.line IS NULL THEN 'added' WHEN b.line IS NULL THEN 'removed' ELSE 'rewritten' END
           AS change,
       coalesce(b.event_type, a.event_type) AS event_type,
       a.line AS before_line, b.line AS after_line,
       (coalesce(b.booked, 0) - coalesce(a.booked, 0))::BIGINT AS booked_change,
       (coalesce(b.captured, 0) - coalesce(a.captured, 0))::BIGINT AS captured_change,
       (coalesce(b.refunded, 0) - coalesce(a.refunded, 0))::BIGINT AS refunded_change
FROM earlier a FULL JOIN accepted b USING (batch, source, event_id) JOIN bases USING (batch)
WHERE a.content IS DISTINCT FROM b.content
