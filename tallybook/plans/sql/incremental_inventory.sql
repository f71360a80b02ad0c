-- uses: landed_items AS items, inventory
SELECT list_position(['april', 'june', 'all'], batch) AS load_no, * EXCLUDE (batch) FROM inventory
