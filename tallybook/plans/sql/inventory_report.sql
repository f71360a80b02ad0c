-- uses: feed_items AS items, inventory
SELECT sku, on_hand, product FROM inventory
