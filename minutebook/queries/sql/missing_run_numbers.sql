-- uses: load_jobs
SELECT repo, workflow_file,
  (run_number + 1)::INTEGER AS first_missing,
  (next_number - 1)::INTEGER AS last_missing,
  next_number - run_number - 1 AS missing_runs,
  started AS after_time,
  next_started AS before_time
FROM (
  SELECT *, lead(run_number) OVER w AS next_number, lead(started) OVER w AS next_started
  FROM (
    SELECT repo, workflow_file, run_number::BIGINT AS run_number, min(run_started_at) AS started
    FROM load_jobs
    WHERE workflow_file IS NOT NULL AND run_number IS NOT NULL
    GROUP BY ALL
  )
  WINDOW w AS (PARTITION BY repo, workflow_file ORDER BY run_number)
)
WHERE next_number > run_number + 1
