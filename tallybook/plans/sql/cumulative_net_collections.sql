-- uses: typed_accepted AS accepted
WITH cash AS (
    SELECT occurred_at::DATE AS day, sum(captured) AS captured, sum(refunded) AS refunded,
           sum(captured - refunded) AS net
    FROM accepted WHERE amount_cents IS NOT NULL GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS business_date
    FROM cash
)
SELECT business_date,
       sum(if(day = business_date, captured, 0))::BIGINT AS captured_cents,
       sum(if(day = business_date, refunded, 0))::BIGINT AS refunded_cents,
       sum(if(day = business_date, net, 0))::BIGINT AS net_cents,
       sum(net)::BIGINT AS cumulative_cents,
       sum(if(day >= date_trunc('month', business_date), net, 0))::BIGINT AS month_to_date_cents,
       sum(if(day >= business_date - 6, net, 0))::BIGINT AS week_cents
FROM calendar JOIN cash ON day <= business_date GROUP BY business_date
