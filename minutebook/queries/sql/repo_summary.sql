-- uses: load_jobs
SELECT repo,
  count(job_name) AS unique_jobs,
  sum(n)::BIGINT AS job_runs,
  round(sum(seconds) / 360) / 10 AS hours,
  sum(minutes)::BIGINT AS billed_min,
  round(sum(minutes) * 0.006, 2)::DOUBLE AS est_cost_usd
FROM (
  SELECT repo, job_name, count(*) AS n, sum(duration_sec) AS seconds, sum(billed_min) AS minutes
  FROM load_jobs
  WHERE os_category = 'Linux'
  GROUP BY ALL
)
GROUP BY ALL
