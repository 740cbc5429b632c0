-- uses: priced_jobs
SELECT repo, workflow_file, job_name,
  count(DISTINCT run_id) AS runs,
  count(DISTINCT run_id) FILTER (conclusion = 'failure') AS failed_runs,
  count(DISTINCT run_id) FILTER (is_flaky) AS flaky_runs,
  flaky_runs / runs AS flaky_share,
  (sum(cost) FILTER (is_flaky))::DOUBLE AS flaky_cost_usd
FROM (
  SELECT *, conclusion = 'failure' AND EXISTS (
    SELECT 1 FROM priced_jobs AS k
    WHERE k.repo = j.repo AND k.workflow_file IS NOT DISTINCT FROM j.workflow_file
      AND k.job_name = j.job_name AND k.run_id = j.run_id
      AND k.conclusion = 'success' AND k.job_started_at > j.job_started_at
  ) AS is_flaky
  FROM priced_jobs AS j
  WHERE conclusion IN ('success', 'failure')
    AND run_id IS NOT NULL AND job_name IS NOT NULL AND job_started_at IS NOT NULL
)
GROUP BY repo, workflow_file, job_name
HAVING flaky_runs > 0
