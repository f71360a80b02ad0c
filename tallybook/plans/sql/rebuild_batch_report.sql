-- uses: feed_items AS items, judged, accepted, findings
SELECT (SELECT count(*) FROM items) AS input_count, count(*) AS accepted_count,
       (SELECT count(*) FROM judged WHERE fate = 'replay') AS duplicate_count,
       (SELECT count(*) FROM findings) AS exception_count,
       coalesce(sum(booked), 0)::BIGINT AS booked_cents,
       coalesce(sum(captured), 0)::BIGINT AS captured_cents,
       coalesce(sum(refunded), 0)::BIGINT AS refunded_cents,
       coalesce(sum(captured - refunded), 0)::BIGINT AS net_cents,
       min(occurred_at) AS event_time_min, max(occurred_at) AS event_time_max,
       max(ingested_at) AS arrival_time_max, NOT EXISTS (FROM findings) AS can_publish
FROM accepted
