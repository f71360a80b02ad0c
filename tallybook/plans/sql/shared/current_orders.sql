-- uses: claims
SELECT * REPLACE (entity_id AS order_id) FROM claims
WHERE is_current AND event_type = 'order.accepted'
