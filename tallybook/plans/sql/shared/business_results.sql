-- uses: batch_items AS items, daily, inventory, order_lines
WITH parts AS (
    SELECT batch, 'day' AS part,
           to_json((date, booked_cents, captured_cents, refunded_cents, events)) AS cells FROM daily
    UNION ALL SELECT batch, 'sku', to_json((sku, on_hand, product)) FROM inventory
    UNION ALL SELECT batch, 'line',
                     to_json((line_pos, input_event_id, order_id, customer_id, occurred_at, sku,
                              product, product_event_id, quantity, unit_price_cents))
              FROM order_lines
    UNION ALL SELECT DISTINCT batch, NULL, NULL FROM items
)
SELECT batch, list(cells::VARCHAR ORDER BY cells::VARCHAR) AS result,
       count(*) FILTER (part = 'day') AS days, count(*) FILTER (part = 'sku') AS skus,
       count(*) FILTER (part = 'line') AS order_lines
FROM parts GROUP BY batch
