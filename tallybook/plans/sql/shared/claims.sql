-- uses: accepted
SELECT *, count(*) OVER entity AS claims,
       row_number() OVER (entity ORDER BY occurred_at DESC, source DESC, event_id DESC) = 1
           AS is_current
FROM accepted WHERE event_type <> 'product.updated'
WINDOW entity AS (PARTITION BY batch, event_type, entity_id)
