-- uses: accepted
SELECT * REPLACE (
    CASE WHEN event_type = 'order.accepted' THEN entity_id
         WHEN json_type(doc, '$.payload.order_id') = 'VARCHAR' THEN doc ->> '$.payload.order_id'
    END AS order_id)
FROM accepted
