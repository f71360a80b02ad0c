-- uses: landed_items AS items, daily
SELECT * EXCLUDE (batch), batch = 'all' AS backfilled
FROM daily WHERE batch = if(date BETWEEN '2025-04-10' AND '2025-04-30', 'all', 'april')
