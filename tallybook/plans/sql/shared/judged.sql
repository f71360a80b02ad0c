-- uses: deliveries
SELECT *,
       CASE WHEN count(DISTINCT content) OVER copies > 1 THEN 'conflicting'
            WHEN row_number() OVER (copies ORDER BY ingested_at, line) = 1 THEN 'accepted'
            ELSE 'replay' END AS fate,
       if(event_type = 'order.accepted',
          list_sum([l.quantity * l.unit_price_cents FOR l IN lines]), 0) AS booked,
       if(event_type = 'payment.captured', amount_cents, 0) AS captured,
       if(event_type = 'refund.issued', amount_cents, 0) AS refunded
FROM deliveries
WINDOW copies AS (PARTITION BY batch, source, event_id)
