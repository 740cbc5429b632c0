-- uses: priced_jobs, read_repo_list
WITH active AS (
  SELECT day, repo, map_values(histogram((run_id, run_started_at))) AS sizes
  FROM priced_jobs
  WHERE run_id IS NOT NULL AND day IS NOT NULL AND repo IN (SELECT repo FROM read_repo_list)
  GROUP BY ALL
),
calendar AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT day,
  count(*) AS listed_repos,
  count(sizes) AS active_repos,
  coalesce(sum(len(sizes)), 0)::BIGINT AS attempts,
  sum(coalesce((len(sizes) + 99) // 100, 1))::BIGINT AS run_requests,
  coalesce(sum(list_sum([(size + 99) // 100 FOR size IN sizes])), 0)::BIGINT AS job_requests,
  (run_requests + job_requests) / 5000 AS allowance_hours
FROM calendar
CROSS JOIN read_repo_list
LEFT JOIN active USING (day, repo)
GROUP BY day
