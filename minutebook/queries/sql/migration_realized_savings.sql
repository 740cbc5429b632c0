-- uses: linux_successes
SELECT repo, month,
  count(*) AS slim_runs,
  count(baseline) AS compared_runs,
  coalesce(sum(baseline), 0)::DOUBLE AS baseline_cost_usd,
  coalesce(sum(cost) FILTER (baseline IS NOT NULL), 0)::DOUBLE AS slim_cost_usd
FROM (
  SELECT repo, month, cost, (
    SELECT avg(b.cost) FROM linux_successes AS b
    WHERE NOT b.is_slim AND b.repo = s.repo AND b.job_name = s.job_name
      AND b.run_started_at < s.run_started_at
  ) AS baseline
  FROM linux_successes AS s
  WHERE is_slim AND job_name IS NOT NULL AND month IS NOT NULL
)
GROUP BY ALL
