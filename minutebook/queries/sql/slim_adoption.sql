-- uses: priced_jobs
WITH linux AS (
  SELECT * FROM priced_jobs WHERE os_category = 'Linux' AND month IS NOT NULL
), moves AS (
  SELECT owner, min(month) AS month FROM linux WHERE is_slim
  GROUP BY owner, repo, workflow_file, job_name
)
SELECT *,
  (SELECT count(*) FROM moves AS m WHERE m.owner = o.owner AND m.month = o.month) AS newly_slim,
  (SELECT count(*) FROM moves AS m WHERE m.owner = o.owner AND m.month <= o.month) AS ever_slim
FROM (
  SELECT owner, month,
    count(*) AS linux_runs,
    count(*) FILTER (is_slim) AS slim_runs,
    sum(if(is_slim, billed_min, 0)) / sum(billed_min) AS slim_minute_share
  FROM linux
  GROUP BY ALL
) AS o
