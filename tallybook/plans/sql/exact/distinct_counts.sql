-- uses: feed_items AS items, deliveries
SELECT coalesce(month, 'all') AS period, count(DISTINCT line) AS deliveries,
       count(DISTINCT source || ' ' || event_id) AS identities,
       count(DISTINCT customer_id) AS customers, count(DISTINCT named) AS skus
FROM (SELECT *, strftime(landed_on, '%Y-%m') AS month,
             unnest(coalesce([l.sku FOR l IN lines], [sku])) AS named
      FROM deliveries JOIN event_feed USING (line))
GROUP BY ROLLUP (month)
