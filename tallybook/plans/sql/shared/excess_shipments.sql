-- uses: movements, current_orders
WITH sent AS (
    SELECT batch, order_id, sku, -sum(quantity)::BIGINT AS shipped
    FROM movements WHERE event_type = 'shipment.sent' GROUP BY ALL
), compared AS (
    SELECT batch, order_id, s.sku, line, event_id, shipped,
           coalesce([l.quantity FOR l IN lines IF l.sku = s.sku][1], 0) AS ordered
    FROM sent s JOIN current_orders USING (batch, order_id)
)
SELECT * FROM compared WHERE shipped > ordered
