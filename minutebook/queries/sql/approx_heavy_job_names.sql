-- uses: load_jobs
SELECT job_name,
  sum(billed_min)::BIGINT AS est_billed_min,
  (sum(sum(billed_min)) OVER ())::BIGINT AS total_billed_min
FROM load_jobs
WHERE job_name IS NOT NULL
GROUP BY job_name
QUALIFY 100 * est_billed_min >= total_billed_min
