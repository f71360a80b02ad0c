-- uses: business_results
SELECT batch, min(batch) OVER (PARTITION BY result) AS same_as, days, skus, order_lines
FROM business_results
