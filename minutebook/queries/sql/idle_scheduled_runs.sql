-- uses: priced_jobs
WITH runs AS (
  SELECT repo, branch, workflow_file, event, run_id,
    min(run_started_at) AS started, sum(cost) AS cost
  FROM priced_jobs
  WHERE branch IS NOT NULL AND run_id IS NOT NULL AND run_started_at IS NOT NULL
  GROUP BY ALL
), scheduled AS (
  SELECT *,
    lag(started) OVER (PARTITION BY repo, branch, workflow_file ORDER BY started, run_id) AS last_at
  FROM runs
  WHERE event = 'schedule'
)
SELECT repo, workflow_file,
  count(*) AS scheduled_runs,
  count(*) FILTER (is_idle) AS idle_runs,
  sum(cost)::DOUBLE AS cost_usd,
  sum(if(is_idle, cost, 0))::DOUBLE AS idle_cost_usd
FROM (
  SELECT *, last_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM runs AS p
    WHERE p.event = 'push' AND p.repo = s.repo AND p.branch = s.branch
      AND p.started > s.last_at AND p.started <= s.started
  ) AS is_idle
  FROM scheduled AS s
)
GROUP BY ALL
