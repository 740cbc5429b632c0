-- uses: linux_successes
SELECT repo, workflow_file, job_name, runner_label,
  len(durations) AS run_count,
  round_even(list_median(durations), 0)::INTEGER AS median_sec,
  list_max(durations) AS max_sec,
  minutes AS current_billed_min,
  round(minutes * 0.006, 2)::DOUBLE AS current_cost,
  round(minutes * 0.002, 2)::DOUBLE AS slim_cost_same_time
FROM (
  SELECT repo, workflow_file, job_name, runner_label,
    list(duration_sec) AS durations,
    sum(billed_min)::BIGINT AS minutes
  FROM linux_successes
  WHERE NOT is_slim
  GROUP BY ALL
)
WHERE len(durations) >= 3 AND list_median(durations) <= 60
