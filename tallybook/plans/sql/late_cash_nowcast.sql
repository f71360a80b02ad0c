-- uses: typed_deliveries
WITH known AS (
    SELECT any_value(event_type) AS event_type, any_value(occurred_at)::DATE AS day,
           any_value(amount_cents) AS cents, greatest(min(ingested_at)::DATE - day, 0) AS delay
    FROM typed_deliveries WHERE amount_cents IS NOT NULL AND ingested_at < '2024-12-01'
    GROUP BY batch, source, event_id HAVING count(DISTINCT content) = 1
), wanted AS (
    SELECT event_type, DATE '2024-11-30' - age::INT AS business_date, age
    FROM range(30) AS ages(age), unnest(['payment.captured', 'refund.issued']) AS types(event_type)
)
SELECT event_type, business_date, sum(if(day = business_date, cents, 0))::BIGINT AS known_cents,
       sum(if(delay <= age, cents, 0)) FILTER (day < '2024-10-01')
           / sum(cents) FILTER (day < '2024-10-01') AS share,
       known_cents / nullif(share, 0) AS estimated_cents
FROM wanted LEFT JOIN known USING (event_type) GROUP BY event_type, business_date
