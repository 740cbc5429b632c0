-- uses: collect_batch
WITH counts AS (
  SELECT l.repo,
    (SELECT count(*) FROM listed_runs AS r
     WHERE r.repo = l.repo AND in_june AND 'completed' IN (status, conclusion)) AS runs,
    (SELECT count(*) FROM collect_batch AS c WHERE c.repo = l.repo) AS jobs
  FROM read_repo_list AS l
)
SELECT * FROM counts
UNION ALL
SELECT NULL, sum(runs)::BIGINT, sum(jobs)::BIGINT FROM counts
