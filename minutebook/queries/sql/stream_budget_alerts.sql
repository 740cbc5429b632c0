-- uses: priced_jobs
SELECT DISTINCT ON (repo, month, budget_usd)
  repo, month, budget_usd, job_id, job_completed_at AS reached_at, spent::DOUBLE AS spent_usd
FROM (
  SELECT *, unnest([1, 10, 100, 1000, 10000]) AS budget_usd
  FROM (
    SELECT *, sum(cost) OVER (PARTITION BY repo, month ORDER BY job_completed_at, job_id) AS spent
    FROM priced_jobs
    WHERE job_id IS NOT NULL AND month IS NOT NULL AND job_completed_at IS NOT NULL
  )
)
WHERE spent >= budget_usd
ORDER BY repo, month, budget_usd, spent
