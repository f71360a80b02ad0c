-- uses: feed_items AS items, violations
SELECT rule, part, regexp_replace(path, '\[\d+\]', '[]') AS field, problem,
       count(*) AS violations, min(line) AS first_line
FROM violations GROUP BY ALL
