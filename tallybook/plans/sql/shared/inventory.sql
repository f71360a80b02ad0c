-- uses: movements, versions
SELECT batch, sku, sum(quantity)::BIGINT AS on_hand,
       coalesce((SELECT name FROM versions v WHERE v.batch = m.batch AND v.sku = m.sku
                 ORDER BY occurred_at DESC, source, event_id LIMIT 1), sku) AS product
FROM movements m GROUP BY batch, sku
