-- uses: accepted, versions
WITH ordered AS (
    SELECT batch, line AS input_line, source AS input_source, event_id AS input_event_id,
           entity_id AS order_id, customer_id, occurred_at,
           generate_subscripts(lines, 1)::INT AS line_pos, unnest(lines, recursive := true)
    FROM accepted WHERE event_type = 'order.accepted'
)
SELECT o.*, o.quantity * o.unit_price_cents AS booked_cents, coalesce(v.name, o.sku) AS product,
       v.event_id AS product_event_id, v.category, v.unit_price_cents AS catalog_price
FROM ordered o
ASOF LEFT JOIN (SELECT * FROM versions WHERE is_effective) v
    ON o.batch = v.batch AND o.sku = v.sku AND o.occurred_at >= v.occurred_at
