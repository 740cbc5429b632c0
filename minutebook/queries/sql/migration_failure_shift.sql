-- uses: load_jobs
SELECT * EXCLUDE (p),
  CASE WHEN p > 0 AND p < 1 THEN
    (slim_failed / slim_runs - std_failed / std_runs)
      / sqrt(p * (1 - p) * (1 / std_runs + 1 / slim_runs))
  END AS z_score
FROM (
  SELECT repo, job_name,
    count(*) FILTER (NOT is_slim) AS std_runs,
    count(*) FILTER (NOT is_slim AND conclusion <> 'success') AS std_failed,
    count(*) FILTER (is_slim) AS slim_runs,
    count(*) FILTER (is_slim AND conclusion <> 'success') AS slim_failed,
    avg((conclusion <> 'success')::INTEGER) AS p
  FROM load_jobs
  WHERE os_category = 'Linux' AND job_name IS NOT NULL
    AND conclusion IN ('success', 'failure', 'timed_out')
  GROUP BY ALL
)
WHERE std_runs >= 3 AND slim_runs >= 3
