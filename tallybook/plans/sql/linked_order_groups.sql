-- uses: typed_accepted AS accepted
WITH RECURSIVE links AS (
    SELECT order_id, coalesce(payment_id, entity_id) AS payment, captured - refunded AS net
    FROM accepted WHERE event_type IN ('payment.captured', 'refund.issued')
), edges AS (
    SELECT 'o' || order_id AS node, 'p' || payment AS other FROM links
    UNION SELECT 'p' || payment, 'o' || order_id FROM links
), spread(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM edges
    UNION ALL
    SELECT e.other, min(s.label)
    FROM spread s JOIN edges e ON s.node = e.node JOIN recurring.spread k ON k.node = e.other
    WHERE s.label < k.label GROUP BY e.other
), grouped AS (
    SELECT links.*, label[2:] AS group_id FROM links JOIN spread ON node = 'o' || order_id
)
SELECT DISTINCT order_id, group_id, count(DISTINCT order_id) OVER whole AS orders,
       count(DISTINCT payment) OVER whole AS payments, (sum(net) OVER whole)::BIGINT AS net_cents
FROM grouped WINDOW whole AS (PARTITION BY group_id)
