-- uses: priced_jobs
WITH results AS (
  SELECT *, lead(job_completed_at) OVER w AS next_at,
    row_number() OVER w - row_number() OVER (
      PARTITION BY repo, workflow_file, job_name, conclusion ORDER BY job_completed_at, job_id
    ) AS island
  FROM priced_jobs
  WHERE branch = 'main' AND conclusion IN ('success', 'failure')
    AND job_id IS NOT NULL AND job_completed_at IS NOT NULL
  WINDOW w AS (PARTITION BY repo, workflow_file, job_name ORDER BY job_completed_at, job_id)
)
SELECT repo, workflow_file, job_name,
  first(job_id ORDER BY job_completed_at, job_id) AS first_job_id,
  min(job_completed_at) AS broken_at,
  count(*) AS failures,
  sum(cost)::DOUBLE AS cost_usd,
  last(next_at ORDER BY job_completed_at, job_id) AS recovered_at,
  date_diff('second', broken_at, recovered_at) AS recovery_sec
FROM results
WHERE conclusion = 'failure'
GROUP BY repo, workflow_file, job_name, island
