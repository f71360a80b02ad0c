-- uses: movements
SELECT batch, sku, occurred_at, count(*) AS movements, sum(quantity)::BIGINT AS net_quantity,
       (sum(sum(quantity)) OVER (PARTITION BY batch, sku ORDER BY occurred_at))::BIGINT AS balance
FROM movements GROUP BY batch, sku, occurred_at
