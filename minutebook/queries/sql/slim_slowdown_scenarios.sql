-- uses: linux_successes
SELECT repo, workflow_file, job_name, time_pct,
  count(*) AS job_runs,
  sum(cost)::DOUBLE AS current_cost_usd,
  sum(slim_minutes)::BIGINT AS slim_billed_min,
  (sum(slim_minutes) * 0.002)::DOUBLE AS slim_cost_usd,
  count(*) FILTER (hundredths > 90000) AS over_limit,
  max(hundredths) <= 90000 AND sum(slim_minutes) * 0.002 < sum(cost) AS pays
FROM (
  SELECT *,
    duration_sec::BIGINT * time_pct AS hundredths,
    greatest((hundredths + 5999) // 6000, 1) AS slim_minutes
  FROM (SELECT *, unnest([100, 150, 200, 300, 400]) AS time_pct FROM linux_successes)
  WHERE NOT is_slim AND duration_sec IS NOT NULL
)
GROUP BY ALL
