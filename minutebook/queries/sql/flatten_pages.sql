-- uses: record_pairs
SELECT * EXCLUDE (run_record, job_page)
FROM record_pairs
WHERE run_record IN (SELECT min([page_id, item_no]) FROM read_run_pages GROUP BY repo, run_id)
