-- uses: typed_accepted AS accepted
WITH cash AS (
    SELECT *, captured - refunded AS net, ingested_at::DATE > occurred_at::DATE AS late
    FROM accepted WHERE amount_cents IS NOT NULL
)
SELECT occurred_at::DATE AS business_date, count(*) AS events,
       count(*) FILTER (late) AS late_events,
       coalesce(sum(net) FILTER (NOT late), 0)::BIGINT AS on_time_net_cents,
       coalesce(sum(net) FILTER (late), 0)::BIGINT AS late_net_cents,
       sum(net)::BIGINT AS net_cents, max(ingested_at) AS complete_at
FROM cash GROUP BY ALL
