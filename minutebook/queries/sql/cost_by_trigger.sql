-- uses: priced_jobs
SELECT repo, month,
  sum(if(event = 'push', cost, 0))::DOUBLE AS push_usd,
  sum(if(event = 'pull_request', cost, 0))::DOUBLE AS pull_request_usd,
  sum(if(event = 'schedule', cost, 0))::DOUBLE AS schedule_usd,
  sum(if(event IN ('push', 'pull_request', 'schedule'), 0, cost))::DOUBLE AS other_usd,
  sum(cost)::DOUBLE AS total_usd
FROM priced_jobs
WHERE month IS NOT NULL
GROUP BY ALL
