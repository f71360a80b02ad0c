-- uses: feed_items AS items, violations
SELECT line, path, problem FROM violations WHERE part = 'payload'
