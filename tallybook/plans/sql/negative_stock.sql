-- uses: typed_accepted AS accepted, balances
SELECT sku, if(arg_max(balance, occurred_at) < 0, 'final', 'historical') AS kind,
       arg_max(balance, occurred_at) AS on_hand,
       min(occurred_at) FILTER (balance < 0) AS first_negative_at,
       arg_min(balance, occurred_at) FILTER (balance < 0) AS first_negative_balance,
       min(balance) AS lowest_balance
FROM balances GROUP BY sku HAVING lowest_balance < 0
