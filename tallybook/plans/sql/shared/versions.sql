-- uses: accepted
SELECT *, count(*) OVER instant AS versions,
       row_number() OVER (instant ORDER BY event_id DESC, source) = 1 AS is_effective
FROM accepted WHERE event_type = 'product.updated'
WINDOW instant AS (PARTITION BY batch, sku, occurred_at)
