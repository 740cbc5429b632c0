-- uses: load_jobs
SELECT * FROM load_jobs
