-- uses: load_jobs
SELECT runner_label, os_category, is_slim,
  count(*) AS job_runs,
  sum(billed_min)::BIGINT AS billed_min,
  round(10 * sum(duration_sec) / count(duration_sec)) / 10 AS avg_sec,
  quantile_cont(duration_sec, 0.5) AS median_sec
FROM load_jobs
GROUP BY ALL
