-- uses: typed_accepted AS accepted, summaries
SELECT order_id, customer_id, booked_cents, captured_cents,
       booked_cents - captured_cents AS open_cents,
       CASE WHEN captured_cents = 0 THEN 'unpaid' WHEN open_cents < 0 THEN 'overpaid'
            ELSE 'underpaid' END AS state,
       ((SELECT max(occurred_at)::DATE FROM summaries) - occurred_at::DATE)::INT AS age_days,
       order_id IN (SELECT order_id FROM accepted WHERE event_type = 'shipment.sent') AS shipped
FROM summaries WHERE booked_cents <> captured_cents
