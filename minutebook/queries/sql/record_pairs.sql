-- uses: read_run_pages, read_job_pages
-- A flat row for every run record and job record of the same run, with where each landed.
SELECT r.repo, workflow_name, workflow_file, r.run_id, run_number, event, branch, run_started_at,
  job_id, job_name, runner_label, runner_os, runner_group, j.status, j.conclusion,
  job_started_at, job_completed_at, duration_sec,
  [r.page_id, r.item_no] AS run_record,
  j.page_id AS job_page
FROM read_run_pages AS r
JOIN read_job_pages AS j ON j.repo = r.repo AND j.run_id = r.run_id
