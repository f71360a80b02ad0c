-- uses: files
WITH given AS (
    SELECT area, folder AS run_id, doc,
           [if(json_type(doc, '$.' || field) LIKE '%BIGINT',
               try_cast(doc ->> ('$.' || field) AS BIGINT), NULL)
            FOR field IN ['accepted_count', 'duplicate_count', 'totals.booked_cents',
                          'totals.captured_cents', 'totals.refunded_cents', 'totals.net_cents']] n
    FROM files WHERE name = 'report.json'
)
SELECT area, run_id, (doc -> 'can_publish')::VARCHAR = 'true' AS can_publish,
       if(json_type(doc, '$.fingerprint') = 'VARCHAR', doc ->> 'fingerprint', NULL) AS fingerprint,
       n[1] AS accepted_count, n[2] AS duplicate_count, n[3] AS booked_cents,
       n[4] AS captured_cents, n[5] AS refunded_cents, n[6] AS net_cents
FROM given
