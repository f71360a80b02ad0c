-- uses: typed_deliveries
-- Orders and products as two batches. Sources get a prefix so that the tables share no identity.
SELECT d.* REPLACE (state AS batch, concat(batch, ':', source) AS source)
FROM typed_deliveries d, unnest(['stalled', 'caught up']) AS states(state)
WHERE batch = 'orders'
   OR batch = 'products' AND (state = 'caught up' OR ingested_at < '2024-10-01')
