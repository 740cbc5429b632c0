-- uses: load_jobs
WITH series AS (
  SELECT repo, workflow_file, job_name, runner_label,
    list(duration_sec ORDER BY job_started_at, job_id) AS durations,
    list(job_started_at ORDER BY job_started_at, job_id) AS starts
  FROM load_jobs
  WHERE conclusion = 'success' AND job_id IS NOT NULL AND job_started_at IS NOT NULL
    AND duration_sec > 0
  GROUP BY ALL
), splits AS (
  SELECT repo, workflow_file, job_name, runner_label,
    starts[k + 1] AS shifted_at,
    k AS before_runs,
    list_median(durations[:k]) AS before_median_sec,
    len(durations) - k AS after_runs,
    list_median(durations[k + 1:]) AS after_median_sec,
    round(k * list_var_pop(durations[:k]) + after_runs * list_var_pop(durations[k + 1:]), 5)
      AS squared_error
  FROM (SELECT *, unnest(generate_series(10, len(durations) - 10)) AS k FROM series)
)
SELECT *
FROM (
  SELECT DISTINCT ON (repo, workflow_file, job_name, runner_label) * EXCLUDE (squared_error)
  FROM splits
  ORDER BY repo, workflow_file, job_name, runner_label, squared_error, before_runs
)
WHERE before_median_sec >= 1.25 * after_median_sec OR after_median_sec >= 1.25 * before_median_sec
