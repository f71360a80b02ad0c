-- uses: typed_accepted AS accepted, order_lines
SELECT input_line, line_pos, input_event_id, order_id, customer_id, occurred_at, sku, product,
       product_event_id, quantity, unit_price_cents, booked_cents
FROM order_lines
