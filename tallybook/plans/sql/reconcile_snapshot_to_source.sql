-- uses: landed_items AS items, daily, inventory
WITH figures AS (
    SELECT batch, 'money' AS kind, item, amount
    FROM (UNPIVOT daily ON booked_cents, captured_cents, refunded_cents INTO NAME item VALUE amount)
    UNION ALL SELECT NULL, 'money', unnest(['booked_cents', 'captured_cents', 'refunded_cents']), 0
    UNION ALL SELECT batch, 'stock', sku, on_hand FROM inventory
)
SELECT kind, item, sum(if(batch = 'all', amount, 0))::BIGINT AS expected,
       sum(if(batch = 'june', amount, 0))::BIGINT AS observed,
       observed - expected AS difference, observed = expected AS passed
FROM figures WHERE batch IS DISTINCT FROM 'april' GROUP BY kind, item
