-- uses: typed_accepted AS accepted, balances
SELECT sku, arg_max(balance, occurred_at) AS on_hand, sum(movements)::BIGINT AS movements,
       min(balance) AS lowest_balance, min(occurred_at) FILTER (balance < 0) AS first_negative_at
FROM balances GROUP BY sku
