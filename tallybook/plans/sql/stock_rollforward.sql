-- uses: typed_accepted AS accepted, movements
WITH dated AS (
    SELECT *, date_trunc('month', occurred_at) AS start FROM movements
), months AS (
    SELECT sku, unnest(generate_series(min(start), (SELECT max(start) FROM dated),
                                       INTERVAL 1 MONTH)) AS shown
    FROM dated GROUP BY sku
)
SELECT sku, strftime(shown, '%Y-%m') AS month,
       sum(if(start < shown, quantity, 0))::BIGINT AS opening,
       sum(if(start = shown AND event_type = 'stock.received', quantity, 0))::BIGINT AS received,
       sum(if(start = shown AND event_type = 'stock.adjusted', quantity, 0))::BIGINT AS adjusted,
       sum(if(start = shown AND event_type = 'shipment.sent', -quantity, 0))::BIGINT AS shipped,
       sum(if(start <= shown, quantity, 0))::BIGINT AS closing
FROM months JOIN dated USING (sku) GROUP BY sku, shown
