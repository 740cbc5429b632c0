-- uses: definition_costs
SELECT repo, workflow_file, job_name,
  cost::DOUBLE AS cost_usd,
  rank() OVER dearest AS cost_rank,
  (sum(cost) OVER dearest)::DOUBLE / sum(cost) OVER () AS cumulative_share,
  sum(cost) OVER dearest - sum(cost) OVER (PARTITION BY cost) < 0.8 * sum(cost) OVER () AS in_top_80
FROM definition_costs
WINDOW dearest AS (ORDER BY cost DESC)
