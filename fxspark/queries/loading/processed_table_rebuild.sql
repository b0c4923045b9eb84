-- uses: processed
SELECT * FROM processed
