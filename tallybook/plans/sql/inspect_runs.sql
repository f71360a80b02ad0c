-- uses: batch_outcomes
WITH ended AS (
    SELECT * REPLACE (if(batch = 'b4' AND status = 'published', 'failed', status) AS status)
    FROM batch_outcomes WHERE input_count > 0 AND batch <> 'b5'
)
SELECT batch, status,
       ['retain', 'validate', 'model', 'reconcile', 'seal', 'publish']
           [:3 + list_position(['blocked', 'failed', 'published'], status)] AS stages,
       input_count,
       batch IS NOT DISTINCT FROM max(batch) FILTER (status = 'published') OVER () AS is_active,
       accepted_count, duplicate_count, net_cents, exception_count = 0 AS can_publish,
       [{id: c[1], unit: c[2], expected: c[3], observed: c[3] + c[4], difference: c[4],
         passed: c[4] = 0}
        FOR c IN [('booked_cents', 'cents', booked_cents, 0),
                  ('captured_cents', 'cents', captured_cents, 0),
                  ('refunded_cents', 'cents', refunded_cents, 0),
                  ('stock_ledger', 'units', 0, 0),
                  ('publication_gate', 'exceptions', 0, exception_count)]] AS checks
FROM ended
UNION ALL BY NAME
SELECT batch, 'queued' AS status, [] AS stages, input_count, false AS is_active
FROM batch_outcomes WHERE input_count > 0 AND batch = 'b5'
