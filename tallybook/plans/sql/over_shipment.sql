-- uses: typed_accepted AS accepted, excess_shipments
SELECT * EXCLUDE (batch) FROM excess_shipments
