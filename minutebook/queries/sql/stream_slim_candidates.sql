-- uses: slim_candidates
SELECT * FROM slim_candidates
