-- uses: accepted, current_orders
SELECT order_id, o.customer_id, o.occurred_at, o.booked::BIGINT AS booked_cents,
       coalesce(sum(e.captured), 0)::BIGINT AS captured_cents,
       coalesce(sum(e.refunded), 0)::BIGINT AS refunded_cents,
       coalesce(sum(e.captured - e.refunded), 0)::BIGINT AS net_cents
FROM current_orders o LEFT JOIN accepted e USING (order_id)
GROUP BY ALL
