-- uses: corrected_feed
SELECT * FROM corrected_feed
