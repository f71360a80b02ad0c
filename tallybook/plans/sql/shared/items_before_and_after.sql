-- uses: corrected_feed
SELECT 'before' AS batch, line, raw FROM event_feed
UNION ALL SELECT 'after', line, raw FROM corrected_feed
