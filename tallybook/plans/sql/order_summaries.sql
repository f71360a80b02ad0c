-- uses: typed_accepted AS accepted, summaries
SELECT * FROM summaries
