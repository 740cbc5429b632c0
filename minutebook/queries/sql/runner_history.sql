-- uses: load_jobs
WITH steps AS (
  SELECT *, lag(runner_label) OVER w AS was_label, lag(is_slim) OVER w AS was_slim,
    row_number() OVER w AS place,
    count(*) OVER (PARTITION BY repo, workflow_file, job_name) AS total
  FROM load_jobs
  WHERE job_id IS NOT NULL AND runner_label IS NOT NULL AND job_started_at IS NOT NULL
  WINDOW w AS (PARTITION BY repo, workflow_file, job_name ORDER BY job_started_at, job_id)
)
SELECT repo, workflow_file, job_name,
  (row_number() OVER w)::INTEGER AS period_no,
  runner_label,
  job_started_at AS valid_from,
  lead(job_started_at) OVER w AS valid_to,
  coalesce(lead(place) OVER w, total + 1) - place AS job_runs,
  CASE
    WHEN place = 1 THEN 'first'
    WHEN is_slim = was_slim THEN 'other'
    ELSE if(is_slim, 'to_slim', 'from_slim')
  END AS change_kind
FROM steps
WHERE runner_label IS DISTINCT FROM was_label
WINDOW w AS (PARTITION BY repo, workflow_file, job_name ORDER BY place)
