-- uses: accepted, current_payments
SELECT batch, r.line, r.event_id, payment_id, r.amount_cents, r.order_id AS refund_order_id,
       c.order_id AS capture_order_id, c.line AS capture_line
FROM accepted r JOIN current_payments c USING (batch, payment_id)
WHERE r.order_id <> c.order_id
