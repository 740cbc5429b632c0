-- uses: priced_jobs
SELECT repo, category,
  count(*) AS job_runs,
  sum(cost)::DOUBLE AS cost_usd,
  sum(cost)::DOUBLE / sum(sum(cost)) OVER (PARTITION BY repo) AS repo_share
FROM (
  SELECT repo, cost,
    CASE
      WHEN conclusion IN ('failure', 'timed_out') THEN 'failed'
      WHEN conclusion IN ('cancelled', 'skipped') THEN conclusion
      WHEN conclusion IS DISTINCT FROM 'success' THEN 'other'
      WHEN EXISTS (
        SELECT 1 FROM priced_jobs AS k
        WHERE k.repo = j.repo AND k.run_id = j.run_id AND k.job_name = j.job_name
          AND k.run_started_at > j.run_started_at
      ) THEN 'redone'
      ELSE 'useful'
    END AS category
  FROM priced_jobs AS j
)
GROUP BY repo, category
