-- uses: load_jobs
SELECT runner_group, os_category, hour_start,
  count(*) AS active_jobs,
  count(*) FILTER (job_started_at >= hour_start) AS started_jobs,
  sum(date_diff(
    'second',
    greatest(job_started_at, hour_start),
    least(job_completed_at, hour_start + INTERVAL 1 HOUR)
  ))::BIGINT AS busy_sec
FROM (
  SELECT *,
    unnest(range(date_trunc('hour', job_started_at), job_completed_at, INTERVAL 1 HOUR))
      AS hour_start
  FROM load_jobs
  WHERE job_completed_at > job_started_at
)
GROUP BY ALL
