-- uses: feed_items AS items, related, current_orders
SELECT order_id, (row_number() OVER (ORDER BY occurred_at, source, event_id))::INT AS seq,
       event_type, source, event_id, occurred_at, line AS input_line, raw
FROM related
WHERE order_id = (SELECT min(order_id) FROM related SEMI JOIN current_orders USING (order_id)
                  WHERE event_type = 'refund.issued')
