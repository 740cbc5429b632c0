-- uses: load_jobs
SELECT *, round(1000 * failures / total) / 10 AS fail_pct
FROM (
  SELECT job_name, count(*) AS total, count(*) FILTER (conclusion = 'failure') AS failures
  FROM load_jobs
  GROUP BY ALL
)
WHERE total >= 10
