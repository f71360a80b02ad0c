WITH last_word AS (
    SELECT * FROM feed_corrections
    WHERE line IS NOT NULL AND operation IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT coalesce(f.line, c.line) AS line,
       if(c.line IS NULL, f.raw, c.raw) AS raw,
       CASE WHEN c.line IS NULL THEN 'kept' WHEN f.line IS NULL THEN 'added' ELSE 'replaced' END
           AS origin,
       correction_id
FROM event_feed f FULL JOIN last_word c ON f.line = c.line
WHERE operation IS DISTINCT FROM 'withdraw'
