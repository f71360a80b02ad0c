-- uses: typed_accepted AS accepted, waiting
SELECT event_type, line, source, event_id, code, missing_id, amount_cents
FROM waiting WHERE ready_at IS NULL
