-- uses: listed_runs
SELECT DISTINCT ON (repo, run_id)
  repo, run_id, workflow_name, workflow_file, run_number, event, branch, run_started_at
FROM listed_runs
WHERE in_june AND 'success' IN (status, conclusion) AND run_id IS NOT NULL
ORDER BY repo, run_id, page_id, item_no
