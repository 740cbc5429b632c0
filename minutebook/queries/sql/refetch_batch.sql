-- uses: record_pairs, listed_runs
WITH kept AS (
  SELECT min([page_id, item_no]) AS run_record,
    fetched_at >= TIMESTAMPTZ '2025-07-10 00:00:00+00' AS is_second
  FROM listed_runs JOIN run_pages USING (page_id, repo)
  WHERE in_june AND 'completed' IN (status, conclusion)
  GROUP BY repo, run_id, is_second
), landed AS (
  SELECT page_id AS job_page, fetched_at >= TIMESTAMPTZ '2025-07-10 00:00:00+00' AS is_second
  FROM job_pages
), collected AS (
  SELECT * EXCLUDE (run_record, job_page)
  FROM record_pairs JOIN kept USING (run_record) JOIN landed USING (job_page, is_second)
)
SELECT * EXCLUDE (is_second)
FROM collected
WHERE is_second OR repo NOT IN (SELECT repo FROM collected WHERE is_second)
