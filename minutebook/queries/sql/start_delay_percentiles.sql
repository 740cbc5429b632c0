-- uses: load_jobs
SELECT runner_label,
  date_trunc('week', run_started_at)::DATE AS week_start,
  count(*) AS attempts,
  quantile_cont(delay, 0.5) AS p50_sec,
  quantile_cont(delay, 0.9) AS p90_sec,
  quantile_cont(delay, 0.99) AS p99_sec,
  max(delay) AS max_sec
FROM (
  SELECT DISTINCT ON (repo, run_id, run_started_at)
    *, greatest(date_diff('second', run_started_at, job_started_at), 0) AS delay
  FROM load_jobs
  WHERE run_id IS NOT NULL AND job_id IS NOT NULL AND run_started_at IS NOT NULL
    AND job_started_at IS NOT NULL AND duration_sec > 0
  ORDER BY repo, run_id, run_started_at, job_started_at, job_id
)
GROUP BY ALL
