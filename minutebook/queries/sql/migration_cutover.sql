-- uses: linux_successes
WITH timed AS (
  SELECT *,
    min(job_started_at) FILTER (is_slim) OVER w AS cutover_at,
    max(job_started_at) FILTER (is_slim) OVER w AS last_slim_at
  FROM linux_successes
  WHERE job_started_at IS NOT NULL AND duration_sec IS NOT NULL
  WINDOW w AS (PARTITION BY repo, workflow_file, job_name)
), sided AS (
  SELECT *,
    NOT is_slim AND job_started_at >= cutover_at - INTERVAL 28 DAY AND job_started_at < cutover_at
      AS is_before,
    is_slim AND job_started_at < cutover_at + INTERVAL 28 DAY AS is_after
  FROM timed
)
SELECT repo, workflow_file, job_name, cutover_at,
  count(*) FILTER (is_before) AS before_runs,
  median(duration_sec) FILTER (is_before) AS before_median_sec,
  avg(cost) FILTER (is_before) AS before_cost_per_job,
  count(*) FILTER (is_after) AS after_runs,
  median(duration_sec) FILTER (is_after) AS after_median_sec,
  avg(cost) FILTER (is_after) AS after_cost_per_job,
  bool_or(job_started_at > last_slim_at) AS rolled_back
FROM sided
GROUP BY repo, workflow_file, job_name, cutover_at
HAVING before_runs > 0 AND after_runs > 0
