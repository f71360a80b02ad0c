-- uses: feed_items AS items, movements
SELECT line AS input_line, line_pos, event_id, sku, quantity, occurred_at FROM movements
