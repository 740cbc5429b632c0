-- uses: priced_jobs
SELECT month, os_category, is_slim,
  count(*) AS job_runs,
  sum(billed_min)::BIGINT AS billed_min,
  round(sum(cost), 2)::DOUBLE AS est_cost_usd
FROM priced_jobs
WHERE month IS NOT NULL
GROUP BY ALL
