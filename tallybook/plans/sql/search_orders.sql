-- uses: typed_accepted AS accepted, summaries
SELECT * FROM summaries WHERE order_id || ' ' || customer_id ILIKE '%7 aCCt-%'
