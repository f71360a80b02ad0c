-- uses: batch_items AS items, judged, findings
-- Also covers the batches that the drills name, which are empty if they are absent.
SELECT batch,
       (SELECT count(*) FROM items WHERE batch = b.batch) AS input_count,
       count(*) FILTER (fate = 'accepted') AS accepted_count,
       count(*) FILTER (fate = 'replay') AS duplicate_count,
       (SELECT count(*) FROM findings WHERE batch = b.batch) AS exception_count,
       if(batch IN (SELECT batch FROM findings), 'blocked', 'published') AS status,
       coalesce(sum(booked) FILTER (fate = 'accepted'), 0)::BIGINT AS booked_cents,
       coalesce(sum(captured) FILTER (fate = 'accepted'), 0)::BIGINT AS captured_cents,
       coalesce(sum(refunded) FILTER (fate = 'accepted'), 0)::BIGINT AS refunded_cents,
       captured_cents - refunded_cents AS net_cents
FROM (SELECT batch FROM items UNION SELECT unnest(['b1', 'b4', 'b5'])) b
LEFT JOIN judged USING (batch)
GROUP BY batch
