-- uses: typed_accepted AS accepted, claims
SELECT event_type, line, entity_id, source, event_id, occurred_at, claims, is_current
FROM claims WHERE claims > 1
