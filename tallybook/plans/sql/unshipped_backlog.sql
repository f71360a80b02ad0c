-- uses: typed_accepted AS accepted, current_orders, movements, inventory
WITH ordered AS (
    SELECT order_id, occurred_at, unnest(lines, recursive := true) FROM current_orders
), open_lines AS (
    SELECT sku, o.occurred_at, o.quantity + coalesce(sum(m.quantity), 0) AS units
    FROM ordered o LEFT JOIN movements m USING (order_id, sku)
    GROUP BY order_id, sku, o.occurred_at, o.quantity HAVING units > 0
), open_skus AS (
    SELECT sku, count(*) AS open_orders, sum(units)::BIGINT AS open_units,
           min(occurred_at) AS oldest_order_at
    FROM open_lines GROUP BY sku
)
SELECT open_skus.*, coalesce(i.on_hand, 0) AS on_hand,
       greatest(open_units - greatest(i.on_hand, 0), 0) AS shortfall
FROM open_skus LEFT JOIN inventory i USING (sku)
