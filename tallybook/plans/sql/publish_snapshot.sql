-- uses: batch_outcomes, daily
SELECT daily.* EXCLUDE (batch) FROM daily JOIN batch_outcomes USING (batch)
WHERE batch = 'b1' AND status = 'published'
