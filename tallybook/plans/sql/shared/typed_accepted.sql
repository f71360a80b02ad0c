-- uses: typed_deliveries AS deliveries, judged
SELECT * REPLACE ('typed' AS batch) FROM judged WHERE fate = 'accepted'
