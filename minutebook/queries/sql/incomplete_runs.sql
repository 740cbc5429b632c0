-- uses: page_items
SELECT repo, run_id,
  CASE
    WHEN run_records = 0 THEN 'no_run'
    WHEN job_records = 0 AND completed > 0 THEN 'no_jobs'
    WHEN found_jobs < announced_jobs THEN 'short'
  END AS problem,
  found_jobs, announced_jobs
FROM (
  SELECT repo,
    (item ->> if(is_run, 'id', 'run_id'))::BIGINT AS run_id,
    count(*) FILTER (is_run) AS run_records,
    count(*) FILTER (is_run AND (item ->> 'status') = 'completed') AS completed,
    count(*) FILTER (NOT is_run) AS job_records,
    count(DISTINCT item ->> 'id') FILTER (NOT is_run) AS found_jobs,
    max(total_count) FILTER (NOT is_run) AS announced_jobs
  FROM (SELECT *, source = 'run_pages' AS is_run FROM page_items)
  GROUP BY ALL
)
WHERE run_id IS NOT NULL AND problem IS NOT NULL
