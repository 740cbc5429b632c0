-- uses: priced_jobs
SELECT job_id, repo, workflow_file, job_name, runner_label, duration_sec,
  cost::DOUBLE AS cost_usd,
  median_sec,
  median(abs(duration_sec - median_sec)) OVER w AS mad_sec
FROM (
  SELECT *,
    median(duration_sec) OVER (PARTITION BY repo, workflow_file, job_name, runner_label)
      AS median_sec
  FROM priced_jobs
  WHERE job_id IS NOT NULL AND duration_sec > 0
)
WINDOW w AS (PARTITION BY repo, workflow_file, job_name, runner_label)
QUALIFY count(*) OVER w >= 10 AND duration_sec - median_sec > greatest(60, 6 * mad_sec)
