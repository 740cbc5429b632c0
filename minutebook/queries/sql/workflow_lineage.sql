-- uses: priced_jobs
WITH RECURSIVE named AS (
  SELECT repo, workflow_file, workflow_name, sum(cost) AS cost
  FROM priced_jobs
  WHERE workflow_file IS NOT NULL
  GROUP BY ALL
), reachable (repo, workflow_file, other) AS (
  SELECT repo, workflow_file, workflow_file FROM named
  UNION
  SELECT r.repo, r.workflow_file, b.workflow_file
  FROM reachable AS r
  JOIN named AS a ON a.repo = r.repo AND a.workflow_file = r.other
  JOIN named AS b ON b.repo = a.repo AND b.workflow_name = a.workflow_name
)
SELECT r.repo, r.workflow_file,
  min(other) AS lineage,
  count(DISTINCT other) AS lineage_files,
  (sum(cost) FILTER (other = r.workflow_file))::DOUBLE AS cost_usd,
  sum(cost)::DOUBLE AS lineage_cost_usd
FROM reachable AS r
JOIN named AS n ON n.repo = r.repo AND n.workflow_file = r.other
GROUP BY r.repo, r.workflow_file
