-- uses: priced_jobs
SELECT repo, workflow_file, job_name, count(*) AS job_runs, sum(cost) AS cost
FROM priced_jobs
GROUP BY ALL
