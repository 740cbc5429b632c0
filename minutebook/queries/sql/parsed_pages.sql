-- Both kinds of page, with the body where it is a JSON object and its list of records.
SELECT *, try_cast(page -> list_name AS JSON[]) AS items
FROM (
  SELECT *, if(regexp_matches(body, '^\s*\{'), try_cast(body AS JSON), NULL) AS page
  FROM (
    SELECT 'run_pages' AS source, 'workflow_runs' AS list_name, * FROM run_pages
    UNION ALL
    SELECT 'job_pages', 'jobs', * FROM job_pages
  )
)
