-- uses: feed_items AS items, violations
SELECT line, path AS field, problem FROM violations WHERE part = 'envelope'
