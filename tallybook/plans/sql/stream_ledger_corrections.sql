-- uses: items_before_and_after AS items, cells
SELECT table_name, row_key, metric, max(amount) FILTER (batch = 'before') AS before_value,
       max(amount) FILTER (batch = 'after') AS after_value
FROM cells GROUP BY ALL
