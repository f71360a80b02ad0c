-- uses: accepted
SELECT batch, line, 1 AS line_pos, event_id, event_type, order_id, occurred_at, sku, quantity
FROM accepted WHERE event_type IN ('stock.received', 'stock.adjusted')
UNION ALL
SELECT batch, line, generate_subscripts(lines, 1)::INT, event_id, event_type, order_id, occurred_at,
       unnest(lines).sku, -unnest(lines).quantity
FROM accepted WHERE event_type = 'shipment.sent'
