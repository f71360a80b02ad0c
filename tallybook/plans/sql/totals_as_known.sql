-- uses: typed_deliveries AS deliveries, judged
WITH known AS (
    SELECT cutoff, any_value(strftime(occurred_at, '%Y-%m')) AS month, any_value(booked) AS booked,
           any_value(captured) AS captured, any_value(refunded) AS refunded
    FROM judged
    JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH)
        AS cutoffs(cutoff) ON ingested_at < cutoff
    WHERE batch IN ('orders', 'captures', 'refunds')
    GROUP BY cutoff, batch, source, event_id HAVING count(DISTINCT content) = 1
)
SELECT cutoff, month, sum(booked)::BIGINT AS booked_cents, sum(captured)::BIGINT AS captured_cents,
       sum(refunded)::BIGINT AS refunded_cents, sum(captured - refunded)::BIGINT AS net_cents,
       count(*) AS events
FROM known GROUP BY ALL
