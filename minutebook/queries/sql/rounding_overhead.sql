-- uses: load_jobs
SELECT repo, workflow_file,
  sum(jobs)::BIGINT AS job_runs,
  sum(used)::BIGINT AS used_sec,
  sum(billed)::BIGINT AS billed_min,
  sum(60 * billed - used)::BIGINT AS overhead_sec,
  sum(greatest((used + 59) // 60, 1))::BIGINT AS merged_billed_min,
  sum(billed - greatest((used + 59) // 60, 1))::BIGINT AS saved_min
FROM (
  SELECT repo, workflow_file, run_id, run_started_at, runner_label,
    count(*) AS jobs, sum(if(duration_sec > 0, duration_sec, 0)) AS used, sum(billed_min) AS billed
  FROM load_jobs
  GROUP BY ALL
)
GROUP BY ALL
