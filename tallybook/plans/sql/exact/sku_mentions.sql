SELECT sku, count(*) AS mentions
FROM (SELECT sku FROM stock_events UNION ALL SELECT unnest(lines).sku FROM shipment_events)
GROUP BY sku
