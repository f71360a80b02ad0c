-- uses: feed_items AS items, accepted
SELECT line AS input_line, event_id, occurred_at, booked::BIGINT AS booked_cents,
       captured AS captured_cents, refunded AS refunded_cents
FROM accepted
