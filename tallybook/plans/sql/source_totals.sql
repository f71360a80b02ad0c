-- uses: feed_items AS items, accepted, inventory
SELECT 'money' AS kind,
       CASE event_type WHEN 'order.accepted' THEN 'booked_cents'
            WHEN 'payment.captured' THEN 'captured_cents' ELSE 'refunded_cents' END AS item,
       sum(booked + captured + refunded)::BIGINT AS expected
FROM accepted WHERE currency IS NOT NULL GROUP BY item
UNION ALL SELECT 'stock', sku, on_hand FROM inventory
