-- uses: accepted, current_payments
SELECT batch, payment_id, c.line, c.event_id, c.amount_cents AS captured_cents,
       sum(r.amount_cents)::BIGINT AS refunded_cents, count(*) AS refunds
FROM accepted r JOIN current_payments c USING (batch, payment_id)
GROUP BY ALL HAVING refunded_cents > captured_cents
