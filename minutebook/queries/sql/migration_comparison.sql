-- uses: linux_successes
SELECT repo, job_name,
  len(std) AS std_runs,
  round(10 * list_sum(std) / list_count(std)) / 10 AS std_avg_sec,
  round_even(list_median(std), 0)::INTEGER AS std_median_sec,
  len(slim) AS slim_runs,
  round(10 * list_sum(slim) / list_count(slim)) / 10 AS slim_avg_sec,
  round_even(list_median(slim), 0)::INTEGER AS slim_median_sec,
  round(1000 * (slim_median_sec::BIGINT - std_median_sec) / nullif(std_median_sec, 0)) / 10
    AS duration_change_pct,
  round(round(100 * std_minutes / std_runs)::BIGINT * 0.00006, 4)::DOUBLE AS std_cost_per_job,
  round(round(100 * slim_minutes / slim_runs)::BIGINT * 0.00002, 4)::DOUBLE AS slim_cost_per_job
FROM (
  SELECT repo, job_name,
    list(duration_sec) FILTER (NOT is_slim) AS std,
    list(duration_sec) FILTER (is_slim) AS slim,
    sum(billed_min) FILTER (NOT is_slim) AS std_minutes,
    sum(billed_min) FILTER (is_slim) AS slim_minutes
  FROM linux_successes
  WHERE job_name IS NOT NULL
  GROUP BY ALL
)
WHERE len(std) > 0 AND len(slim) > 0
