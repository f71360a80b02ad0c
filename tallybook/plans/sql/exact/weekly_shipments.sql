-- uses: typed_accepted AS accepted, movements
WITH dated AS (
    SELECT *, occurred_at::DATE - DATE '2024-12-02' AS day,
           if(event_type = 'shipment.sent', -quantity, 0) AS units
    FROM movements
)
SELECT sku, DATE '2024-12-02' + start::INT AS week_start,
       sum(if(day BETWEEN start AND start + 6, units, 0))::BIGINT AS actual_units,
       sum(if(day < 0, quantity, 0))::BIGINT AS opening_stock,
       sum(if(day BETWEEN -56 AND -1, units, 0)) / 8 AS recent_mean
FROM dated, range(0, 28, 7) AS weeks(start)
GROUP BY sku, start HAVING sum(if(day < 0, units, 0)) > 0
