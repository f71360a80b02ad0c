-- uses: typed_accepted AS accepted, current_orders
SELECT order_id, EXISTS (FROM accepted r WHERE r.event_type = 'refund.issued'
    AND r.order_id = o.order_id AND r.occurred_at <= o.occurred_at + INTERVAL 30 DAYS) AS refunded
FROM current_orders o WHERE occurred_at >= '2024-09-01'
