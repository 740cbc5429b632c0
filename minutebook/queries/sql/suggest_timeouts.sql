-- uses: priced_jobs
SELECT repo, workflow_file, job_name, runner_label, timeout_min,
  count(*) FILTER (conclusion = 'success') AS successes,
  count(*) FILTER (duration_sec > 60 * timeout_min) AS stopped_runs,
  count(*) FILTER (duration_sec > 60 * timeout_min AND conclusion = 'success') AS stopped_successes,
  sum(if(conclusion = 'success', 0, cut_usd))::DOUBLE AS saving_usd,
  sum(if(conclusion = 'success', cut_usd, 0))::DOUBLE AS cut_from_successes_usd
FROM (
  SELECT *,
    least(greatest(ceil(3 * quartile / 60), 5), if(is_slim, 15, 360))::BIGINT AS timeout_min,
    greatest(billed_min - timeout_min, 0) * rate AS cut_usd
  FROM (
    SELECT *, quantile_cont(duration_sec, 0.75) FILTER (conclusion = 'success') OVER w AS quartile
    FROM priced_jobs
    WHERE duration_sec > 0
    WINDOW w AS (PARTITION BY repo, workflow_file, job_name, runner_label)
  )
)
GROUP BY repo, workflow_file, job_name, runner_label, timeout_min
HAVING successes >= 20
