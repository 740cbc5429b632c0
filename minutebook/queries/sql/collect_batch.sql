-- uses: record_pairs, listed_runs
SELECT * EXCLUDE (run_record, job_page)
FROM record_pairs
WHERE run_record IN (
  SELECT min([page_id, item_no])
  FROM listed_runs
  WHERE in_june AND 'completed' IN (status, conclusion)
  GROUP BY repo, run_id
)
