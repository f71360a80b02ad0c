-- uses: typed_accepted AS accepted, versions
SELECT line, sku, occurred_at, source, event_id, name, versions, is_effective
FROM versions WHERE versions > 1
