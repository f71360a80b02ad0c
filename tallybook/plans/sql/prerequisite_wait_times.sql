-- uses: typed_accepted AS accepted, waiting
WITH gathered AS (
    SELECT event_type, count(*) AS events, count(*) FILTER (ready_at IS NULL) AS unresolved,
           count(*) FILTER (ready_at > ingested_at) AS waited,
           list_sort(list((epoch_us(ready_at) - epoch_us(ingested_at)) // 1000000)
                     FILTER (ready_at > ingested_at)) AS waits
    FROM waiting GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[ceil(0.5 * waited)::BIGINT] AS p50_seconds,
       waits[ceil(0.95 * waited)::BIGINT] AS p95_seconds, waits[-1] AS max_seconds
FROM gathered
