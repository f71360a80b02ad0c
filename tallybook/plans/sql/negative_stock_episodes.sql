-- uses: typed_accepted AS accepted, balances
WITH ends AS (
    SELECT *, min(occurred_at) FILTER (balance >= 0)
                  OVER (PARTITION BY sku ORDER BY occurred_at DESC) AS ended_at
    FROM balances
)
SELECT sku, min(occurred_at) AS started_at, ended_at, count(*) AS instants,
       min(balance) AS lowest_balance, first(occurred_at ORDER BY balance, occurred_at) AS lowest_at
FROM ends WHERE balance < 0 GROUP BY sku, ended_at
