-- uses: typed_accepted AS accepted, misdirected_refunds
SELECT * EXCLUDE (batch) FROM misdirected_refunds
