-- uses: typed_accepted AS accepted, versions
SELECT sku, occurred_at AS valid_from, lead(occurred_at) OVER timeline AS valid_to,
       row_number() OVER timeline AS version_no, event_id, name, category, unit_price_cents
FROM versions WHERE is_effective
WINDOW timeline AS (PARTITION BY sku ORDER BY occurred_at)
