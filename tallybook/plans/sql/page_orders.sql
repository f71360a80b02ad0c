-- uses: typed_accepted AS accepted, summaries
SELECT *, row_number() OVER (ORDER BY order_id) AS position, count(*) OVER () AS total
FROM summaries ORDER BY order_id LIMIT 25 OFFSET 100
