-- uses: valid_rows, linux_successes
SELECT repo, workflow_file, job_name, runner_label, run_count, later_runs, slim_runs,
  CASE
    WHEN later_runs = 0 THEN 'unseen'
    WHEN slim_runs = 0 THEN 'waiting'
    WHEN now_slim THEN 'moved'
    ELSE 'rolled_back'
  END AS state,
  0.006 * minutes AS before_cost_per_job,
  0.002 * minutes AS planned_cost_per_job,
  0.002 * slim_minutes AS actual_cost_per_job
FROM (
  SELECT repo, workflow_file, job_name, runner_label,
    count(*) AS run_count,
    avg(greatest(ceil(duration_sec / 60), 1)) AS minutes
  FROM (
    SELECT DISTINCT ON (job_id) *
    FROM valid_rows
    WHERE fetched_at < TIMESTAMP '2025-03-01'
    ORDER BY job_id, job_completed_at DESC NULLS LAST, repo, workflow_name, workflow_file, run_id,
      run_number, event, branch, run_started_at, job_name, runner_label, runner_os, runner_group,
      status, conclusion, job_started_at, duration_sec
  )
  WHERE conclusion = 'success'
    AND regexp_matches(runner_os, '(?i)ubuntu|linux')
    AND NOT coalesce(contains(runner_label, 'slim'), false)
  GROUP BY ALL
  HAVING count(*) >= 3 AND median(duration_sec) <= 60
) AS plan, LATERAL (
  SELECT count(*) AS later_runs,
    count(*) FILTER (is_slim) AS slim_runs,
    avg(billed_min) FILTER (is_slim) AS slim_minutes,
    last(is_slim ORDER BY job_started_at, job_id NULLS FIRST) AS now_slim
  FROM linux_successes AS later
  WHERE job_started_at >= TIMESTAMP '2025-03-01'
    AND later.repo = plan.repo
    AND later.workflow_file IS NOT DISTINCT FROM plan.workflow_file
    AND later.job_name IS NOT DISTINCT FROM plan.job_name
)
