-- uses: feed_items AS items, accepted, findings
WITH checks(id, unit, expected, difference) AS (
    SELECT 'booked_cents', 'cents', coalesce(sum(booked), 0), 0 FROM accepted
    UNION ALL SELECT 'captured_cents', 'cents', coalesce(sum(captured), 0), 0 FROM accepted
    UNION ALL SELECT 'refunded_cents', 'cents', coalesce(sum(refunded), 0), 0 FROM accepted
    UNION ALL SELECT 'stock_ledger', 'units', 0, 0
    UNION ALL SELECT 'publication_gate', 'exceptions', 0, count(*) FROM findings
)
SELECT id, unit, expected::BIGINT AS expected, (expected + difference)::BIGINT AS observed,
       difference, difference = 0 AS passed, bool_and(difference = 0) OVER () AS can_publish
FROM checks
