-- uses: load_jobs
-- A peak begins when a job starts or at midnight; count the running jobs at each such instant.
WITH ran AS (
  SELECT runner_label, job_started_at AS since, job_completed_at AS until
  FROM load_jobs
  WHERE job_completed_at > job_started_at
), instants AS (
  SELECT runner_label, since AS instant FROM ran
  UNION
  SELECT runner_label, unnest(generate_series(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY))
  FROM ran
)
SELECT DISTINCT ON (runner_label, day) *
FROM (
  SELECT i.runner_label, instant::DATE AS day, count(*) AS peak_jobs, instant AS peak_at
  FROM instants AS i
  JOIN ran ON ran.runner_label IS NOT DISTINCT FROM i.runner_label
    AND since <= instant AND instant < until
  GROUP BY ALL
)
ORDER BY runner_label, day, peak_jobs DESC, peak_at
