-- uses: read_run_pages, read_repo_list
SELECT *, created_at >= '2025-06-01' AND created_at < '2025-07-01' AS in_june
FROM read_run_pages
WHERE repo IN (SELECT repo FROM read_repo_list)
