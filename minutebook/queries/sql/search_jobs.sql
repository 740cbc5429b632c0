-- uses: load_jobs
SELECT * FROM load_jobs WHERE contains(job_name, 'lint')
