-- uses: batch_items AS items, cells
WITH baseline AS (
    SELECT cells.* REPLACE (names.batch AS batch)
    FROM cells, (SELECT DISTINCT batch FROM items) names WHERE cells.batch = 'b1'
)
SELECT batch, table_name, row_key, metric, a.amount AS before_value, b.amount AS after_value,
       coalesce(b.amount, 0) - coalesce(a.amount, 0) AS difference
FROM baseline a FULL JOIN cells b USING (batch, table_name, row_key, metric)
WHERE a.amount IS DISTINCT FROM b.amount
