-- uses: typed_accepted AS accepted, excess_refunds
SELECT * EXCLUDE (batch), refunded_cents - captured_cents AS excess_cents FROM excess_refunds
