-- uses: load_jobs
SELECT *, CASE WHEN at_limit > 0 THEN 'hit' WHEN p95_sec >= 720 THEN 'near' ELSE 'safe' END AS risk
FROM (
  SELECT repo, workflow_file, job_name,
    count(*) AS job_runs,
    list_sort(list(duration_sec))[(95 * count(*) + 99) // 100] AS p95_sec,
    max(duration_sec) AS max_sec,
    count(*) FILTER (duration_sec >= 900) AS at_limit
  FROM load_jobs
  WHERE os_category = 'Linux' AND is_slim AND duration_sec > 0
  GROUP BY ALL
)
