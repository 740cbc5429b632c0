-- uses: load_jobs
WITH RECURSIVE ran AS (
  SELECT repo, run_id, run_started_at, job_id, job_name,
    job_started_at AS started, job_completed_at AS completed
  FROM load_jobs
  WHERE job_id IS NOT NULL AND run_id IS NOT NULL AND run_started_at IS NOT NULL
    AND job_completed_at > job_started_at
), waits AS (
  SELECT j.job_id,
    first(p.job_id ORDER BY p.completed DESC, p.job_id) AS predecessor,
    max(p.completed) AS ready
  FROM ran AS j JOIN ran AS p USING (repo, run_id, run_started_at)
  WHERE p.completed <= j.started
  GROUP BY j.job_id
), chain (job_id) AS (
  SELECT first(job_id ORDER BY completed DESC, job_id)
  FROM ran
  GROUP BY repo, run_id, run_started_at
  UNION ALL
  SELECT predecessor FROM chain JOIN waits USING (job_id)
)
SELECT repo, run_id, run_started_at,
  (row_number() OVER (PARTITION BY repo, run_id, run_started_at ORDER BY completed))::INTEGER
    AS step_no,
  job_id, job_name,
  date_diff('second', coalesce(ready, run_started_at), started) AS wait_sec,
  date_diff('second', started, completed) AS run_sec
FROM chain JOIN ran USING (job_id) LEFT JOIN waits USING (job_id)
