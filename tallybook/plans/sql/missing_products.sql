-- uses: typed_accepted AS accepted, order_lines, movements, versions
WITH uses AS (
    SELECT sku, 'order' AS kind, occurred_at FROM order_lines WHERE product_event_id IS NULL
    UNION ALL SELECT sku, 'stock', occurred_at
    FROM movements ANTI JOIN versions USING (sku) ANTI JOIN order_lines USING (sku)
)
SELECT sku, kind, count(*) AS uses, min(occurred_at) AS first_used_at,
       max(occurred_at) AS last_used_at,
       (SELECT min(occurred_at) FROM versions v WHERE v.sku = u.sku) AS first_version_at
FROM uses u GROUP BY sku, kind
