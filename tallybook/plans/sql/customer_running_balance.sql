-- uses: typed_accepted AS accepted, current_orders
WITH entries AS (
    SELECT customer_id, occurred_at, booked, captured, refunded FROM current_orders
    UNION ALL
    SELECT o.customer_id, e.occurred_at, 0, e.captured, e.refunded
    FROM accepted e JOIN current_orders o USING (order_id) WHERE e.amount_cents IS NOT NULL
)
SELECT customer_id, occurred_at, sum(booked)::BIGINT AS booked_cents,
       sum(captured)::BIGINT AS captured_cents, sum(refunded)::BIGINT AS refunded_cents,
       (sum(sum(booked - captured)) OVER so_far)::BIGINT AS open_cents,
       (sum(sum(captured - refunded)) OVER so_far)::BIGINT AS net_to_date_cents
FROM entries GROUP BY customer_id, occurred_at
WINDOW so_far AS (PARTITION BY customer_id ORDER BY occurred_at)
