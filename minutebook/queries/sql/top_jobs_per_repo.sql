-- uses: definition_costs
SELECT repo,
  (row_number() OVER (PARTITION BY repo ORDER BY cost DESC, workflow_file, job_name))::INTEGER
    AS place,
  workflow_file, job_name, job_runs,
  cost::DOUBLE AS cost_usd,
  cost::DOUBLE / sum(cost) OVER (PARTITION BY repo) AS repo_share
FROM definition_costs
QUALIFY place <= 5
