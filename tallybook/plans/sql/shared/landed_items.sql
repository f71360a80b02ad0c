-- The feed as it stood on three days, each judged as a batch of its own.
SELECT batch, line, raw
FROM event_feed
JOIN (VALUES ('april', DATE '2025-04-19'), ('june', DATE '2025-06-01'), ('all', DATE 'infinity'))
    AS cuts(batch, cut) ON landed_on < cut
