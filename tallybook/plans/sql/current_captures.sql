-- uses: typed_accepted AS accepted, current_payments
SELECT payment_id, line, source, event_id, occurred_at, order_id, amount_cents FROM current_payments
