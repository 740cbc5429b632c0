-- uses: load_jobs
SELECT job_name, runner_label, count(*) AS runs, quantile_cont(duration_sec, 0.5) AS median_sec
FROM load_jobs
WHERE workflow_file = 'ci.yml'
GROUP BY ALL
