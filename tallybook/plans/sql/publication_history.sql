-- uses: runs, reports
WITH readable AS (
    SELECT run_id, updated_at, fingerprint, booked_cents, captured_cents, refunded_cents, net_cents
    FROM runs JOIN reports USING (run_id) WHERE status = 'published' AND area = 'snapshots'
), cells AS (
    UNPIVOT (FROM readable WHERE COLUMNS(*) IS NOT NULL)
    ON booked_cents, captured_cents, refunded_cents, net_cents INTO NAME metric VALUE cents
)
SELECT run_id, metric, lag(run_id) OVER turn AS previous_run_id,
       lag(cents) OVER turn AS before_cents, cents AS after_cents,
       cents - before_cents AS difference,
       fingerprint = lag(fingerprint) OVER turn AS same_business_result
FROM cells WINDOW turn AS (PARTITION BY metric ORDER BY updated_at, run_id)
QUALIFY previous_run_id IS NOT NULL
