-- uses: feed_items AS items, related, current_orders
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY e.occurred_at, e.source, e.event_id) AS seq,
       o.customer_id, e.event_type, e.source, e.event_id, e.entity_id, e.occurred_at, e.ingested_at,
       e.line AS input_line
FROM related e JOIN current_orders o USING (order_id)
