-- uses: claims
SELECT * REPLACE (entity_id AS payment_id) FROM claims
WHERE is_current AND event_type = 'payment.captured'
