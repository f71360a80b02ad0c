-- uses: rejects, judged, versions, movements, order_lines, balances, event_findings
SELECT *, CASE WHEN code IN ('invalid_schema', 'identity_conflict') THEN 'quarantined'
               WHEN code LIKE 'missing%' THEN 'pending' ELSE 'blocked' END AS severity
FROM (
    SELECT batch, code, event_id, line FROM event_findings
    UNION ALL SELECT batch, 'invalid_schema', event_id, line FROM rejects
    UNION ALL SELECT batch, 'identity_conflict', event_id, line
              FROM judged WHERE fate = 'conflicting'
    UNION ALL SELECT batch, 'product_version_conflict', event_id, line
              FROM versions WHERE versions > 1
    UNION ALL SELECT DISTINCT batch, 'negative_stock', sku, NULL FROM balances WHERE balance < 0
    UNION ALL SELECT DISTINCT batch, 'missing_product', sku, NULL FROM movements
              ANTI JOIN versions USING (batch, sku) ANTI JOIN order_lines USING (batch, sku)
)
