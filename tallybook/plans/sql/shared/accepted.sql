-- uses: judged
SELECT * FROM judged WHERE fate = 'accepted'
