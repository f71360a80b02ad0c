-- uses: text_items AS items, documents
SELECT row_number() OVER (ORDER BY landed_on, line) AS position, landed_on, documents.raw,
       doc IS NOT NULL AS is_object
FROM documents JOIN event_feed USING (line)
