-- uses: orphans
SELECT * FROM orphans
