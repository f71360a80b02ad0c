-- uses: runs, reports, orphans
SELECT runs.run_id, updated_at AS published_at, fingerprint, accepted_count, duplicate_count,
       booked_cents, captured_cents, refunded_cents, net_cents,
       (SELECT status FROM runs ORDER BY created_at DESC, run_id DESC LIMIT 1) AS latest_status,
       orphans
FROM (SELECT count(*) AS orphans FROM orphans)
LEFT JOIN runs ON is_active
LEFT JOIN reports ON reports.run_id = runs.run_id AND area = 'snapshots'
