-- uses: daily, inventory
SELECT batch, 'daily' AS table_name, date AS row_key, metric, amount
FROM (UNPIVOT daily ON COLUMNS(* EXCLUDE (batch, date)) INTO NAME metric VALUE amount)
UNION ALL SELECT batch, 'inventory', sku, 'on_hand', on_hand FROM inventory
