-- uses: slim_candidates
WITH judged AS (
  SELECT *,
    CASE
      WHEN (
        SELECT is_slim FROM linux_successes AS j
        WHERE j.repo = c.repo
          AND j.workflow_file IS NOT DISTINCT FROM c.workflow_file
          AND j.job_name IS NOT DISTINCT FROM c.job_name
        ORDER BY job_started_at DESC NULLS LAST, job_id DESC NULLS LAST
        LIMIT 1
      ) THEN 'moved'
      WHEN max_sec > 900 THEN 'too_long'
      ELSE 'ready'
    END AS verdict
  FROM slim_candidates AS c
)
SELECT repo, workflow_file, job_name, runner_label, max_sec, verdict,
  if(verdict = 'ready', current_billed_min * 0.004, 0)::DOUBLE AS saving_usd,
  if(verdict = 'ready', rank() OVER (PARTITION BY verdict ORDER BY current_billed_min DESC), NULL)
    AS priority
FROM judged
