-- uses: accepted
-- Each event that needs another, with the time at which that one first arrived.
SELECT e.*, if(e.event_type = 'refund.issued', 'missing_payment', 'missing_order') AS code,
       coalesce(e.payment_id, e.order_id) AS missing_id, p.ready_at
FROM accepted e
LEFT JOIN (SELECT batch, event_type, entity_id, min(ingested_at) AS ready_at
           FROM accepted GROUP BY ALL) p
    ON p.batch = e.batch AND p.entity_id = coalesce(e.payment_id, e.order_id)
   AND p.event_type = if(e.event_type = 'refund.issued', 'payment.captured', 'order.accepted')
WHERE e.event_type IN ('payment.captured', 'shipment.sent', 'refund.issued')
