-- uses: load_jobs
WITH reviewed AS (
  SELECT * FROM load_jobs
  WHERE event = 'pull_request' AND run_id IS NOT NULL AND job_completed_at > job_started_at
)
SELECT repo, workflow_file, branch, run_id, run_started_at, superseded_at,
  count(*) AS late_jobs,
  sum(date_diff('second', greatest(superseded_at, job_started_at), job_completed_at))::BIGINT
    AS avoidable_sec
FROM (
  SELECT *, (
    SELECT min(n.run_started_at) FROM reviewed AS n
    WHERE n.repo = j.repo AND n.workflow_file = j.workflow_file AND n.branch = j.branch
      AND n.run_started_at > j.run_started_at
  ) AS superseded_at
  FROM reviewed AS j
)
WHERE job_completed_at > superseded_at
GROUP BY ALL
