-- uses: stalled_and_caught_up AS deliveries, order_lines
SELECT input_line, line_pos, a.order_id, a.sku, a.booked_cents,
       a.product AS old_product, a.product_event_id AS old_product_event_id,
       b.product AS new_product, b.product_event_id AS new_product_event_id
FROM order_lines a JOIN order_lines b USING (input_line, line_pos)
WHERE a.batch = 'stalled' AND b.batch = 'caught up'
  AND (a.product <> b.product OR a.product_event_id IS DISTINCT FROM b.product_event_id)
