-- uses: feed_items AS items, summaries, related, order_lines
SELECT *,
       (SELECT list(struct_pack(source, event_id, event_type, input_line := line)
                    ORDER BY occurred_at, source, event_id)
        FROM related r WHERE r.order_id = s.order_id) AS events,
       (SELECT list(struct_pack(sku, product, product_event_id, quantity, unit_price_cents)
                    ORDER BY occurred_at, input_source, input_event_id, line_pos)
        FROM order_lines l WHERE l.order_id = s.order_id) AS lines
FROM summaries s
