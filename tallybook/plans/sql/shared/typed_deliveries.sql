-- The six typed tables as one. Identity is judged per table, which takes the place of the batch.
SELECT * REPLACE (make_timestamp(epoch_us(occurred_at)) AS occurred_at,
                  make_timestamp(epoch_us(ingested_at)) AS ingested_at),
       to_json((event_type, epoch_us(occurred_at), entity_id, customer_id, order_id, payment_id,
                amount_cents, coalesce(currency, 'USD'), sku, quantity, reason, name, category,
                unit_price_cents, lines, extra))::VARCHAR AS content
FROM (
    SELECT 'orders' AS batch, * FROM order_events
    UNION ALL BY NAME SELECT 'captures' AS batch, * FROM capture_events
    UNION ALL BY NAME SELECT 'refunds' AS batch, * FROM refund_events
    UNION ALL BY NAME SELECT 'stock' AS batch, * FROM stock_events
    UNION ALL BY NAME SELECT 'products' AS batch, * FROM product_events
    UNION ALL BY NAME SELECT 'shipments' AS batch, * REPLACE (
        [struct_insert(l, unit_price_cents := NULL::BIGINT) FOR l IN lines] AS lines)
    FROM shipment_events
)
