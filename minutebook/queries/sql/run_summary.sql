-- uses: priced_jobs
SELECT repo, run_id, run_started_at,
  (row_number() OVER (PARTITION BY repo, run_id ORDER BY run_started_at))::INTEGER AS attempt_no,
  count(*) AS job_runs,
  sum(billed_min)::BIGINT AS billed_min,
  sum(cost)::DOUBLE AS cost_usd,
  date_diff('second', run_started_at, max(job_completed_at)) AS elapsed_sec,
  CASE
    WHEN count(conclusion) < count(*) THEN 'unfinished'
    WHEN list_has_any(list(conclusion), ['failure', 'timed_out']) THEN 'failure'
    WHEN list_contains(list(conclusion), 'cancelled') THEN 'cancelled'
    ELSE 'success'
  END AS outcome
FROM priced_jobs
WHERE run_id IS NOT NULL AND run_started_at IS NOT NULL
GROUP BY repo, run_id, run_started_at
