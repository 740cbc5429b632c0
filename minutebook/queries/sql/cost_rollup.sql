-- uses: priced_jobs
SELECT
  CASE grouping(owner, repo, workflow_file)
    WHEN 0 THEN 'workflow' WHEN 1 THEN 'repo' WHEN 3 THEN 'owner' ELSE 'total'
  END AS level,
  owner, repo, workflow_file,
  count(*) AS job_runs,
  count(DISTINCT run_id) AS runs,
  sum(billed_min)::BIGINT AS billed_min,
  sum(cost)::DOUBLE AS cost_usd
FROM priced_jobs
GROUP BY ROLLUP (owner, repo, workflow_file)
HAVING count(*) > 0
