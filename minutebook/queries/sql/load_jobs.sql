-- uses: valid_rows
SELECT DISTINCT ON (job_id)
  * EXCLUDE (batch, fetched_at),
  if(duration_sec > 60, (duration_sec - 1) // 60 + 1, 1)::INTEGER AS billed_min,
  CASE
    WHEN regexp_matches(runner_os, '(?i)ubuntu|linux') THEN 'Linux'
    WHEN regexp_matches(runner_os, '(?i)windows') THEN 'Windows'
    WHEN regexp_matches(runner_os, '(?i)macos') THEN 'macOS'
    ELSE 'Other'
  END AS os_category,
  coalesce(contains(runner_label, 'slim'), false) AS is_slim
FROM valid_rows
ORDER BY job_id, job_completed_at DESC NULLS LAST, repo, workflow_name, workflow_file, run_id,
  run_number, event, branch, run_started_at, job_name, runner_label, runner_os, runner_group,
  status, conclusion, job_started_at, duration_sec
