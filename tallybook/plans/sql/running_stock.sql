-- uses: typed_accepted AS accepted, balances
SELECT sku, occurred_at, net_quantity, balance FROM balances
