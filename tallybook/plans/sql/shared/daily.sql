-- uses: accepted
SELECT batch, strftime(occurred_at, '%Y-%m-%d') AS date, sum(booked)::BIGINT AS booked_cents,
       sum(captured)::BIGINT AS captured_cents, sum(refunded)::BIGINT AS refunded_cents,
       sum(captured - refunded)::BIGINT AS net_cents, count(*) AS events
FROM accepted GROUP BY ALL
