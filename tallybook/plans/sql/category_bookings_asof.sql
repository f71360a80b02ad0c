-- uses: typed_accepted AS accepted, order_lines
SELECT strftime(occurred_at, '%Y-%m') AS month, coalesce(category, '') AS category,
       count(DISTINCT order_id) AS orders, count(*) AS order_lines, sum(quantity)::BIGINT AS units,
       sum(booked_cents)::BIGINT AS booked_cents,
       sum(quantity * catalog_price)::BIGINT AS catalog_cents,
       count(*) FILTER (unit_price_cents <> catalog_price) AS repriced_lines
FROM order_lines GROUP BY ALL
