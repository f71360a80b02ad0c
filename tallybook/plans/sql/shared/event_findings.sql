-- uses: claims, waiting, order_lines, misdirected_refunds, excess_refunds, excess_shipments
SELECT batch, 'entity_conflict' AS code, event_id, line, event_type FROM claims WHERE claims > 1
UNION ALL SELECT batch, code, event_id, line, event_type FROM waiting WHERE ready_at IS NULL
UNION ALL SELECT batch, 'missing_product', input_event_id, input_line, 'order.accepted'
          FROM order_lines WHERE product_event_id IS NULL
UNION ALL SELECT batch, 'refund_order_mismatch', event_id, line, 'refund.issued'
          FROM misdirected_refunds
UNION ALL SELECT batch, 'over_refund', event_id, line, 'payment.captured' FROM excess_refunds
UNION ALL SELECT batch, 'over_shipment', event_id, line, 'order.accepted' FROM excess_shipments
