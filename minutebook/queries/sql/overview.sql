-- uses: load_jobs
SELECT
  count(DISTINCT repo) AS repos,
  count(DISTINCT workflow_name) AS workflows,
  count(DISTINCT job_name) AS unique_jobs,
  count(*) AS total_job_runs,
  sum(duration_sec)::BIGINT AS total_duration_sec,
  round(total_duration_sec / 360) / 10 AS total_hours,
  sum(billed_min)::BIGINT AS total_billed_min
FROM load_jobs
