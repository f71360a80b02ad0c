-- uses: typed_deliveries
SELECT event_type, source,
       list_sort(list(floor((epoch_us(ingested_at) - epoch_us(occurred_at)) / 1e6))) AS lags
FROM typed_deliveries GROUP BY ALL
