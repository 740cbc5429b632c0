-- uses: load_jobs
-- The jobs with their exact list price and the day and month of their run.
SELECT *,
  CASE os_category
    WHEN 'Linux' THEN if(is_slim, 0.002, 0.006)
    WHEN 'Windows' THEN 0.010
    WHEN 'macOS' THEN 0.062
    ELSE 0.006
  END AS rate,
  billed_min * rate AS cost,
  run_started_at::DATE AS day,
  left(run_started_at::VARCHAR, 7) AS month,
  split_part(repo, '/', 1) AS owner
FROM load_jobs
