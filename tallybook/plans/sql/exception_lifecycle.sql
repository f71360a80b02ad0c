-- uses: landed_items AS items, findings
WITH numbered AS (
    SELECT list_position(['april', 'june', 'all'], batch) AS load_no, * FROM findings
), sides AS (
    SELECT *, 'after' AS side FROM numbered
    UNION ALL SELECT * REPLACE (load_no + 1 AS load_no), 'before' FROM numbered WHERE load_no < 3
)
SELECT load_no, code, severity, event_id, line, count(*) FILTER (side = 'before') AS before_count,
       count(*) FILTER (side = 'after') AS after_count
FROM sides GROUP BY ALL HAVING before_count <> after_count
