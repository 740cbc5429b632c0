-- uses: priced_jobs
SELECT month, os_category, is_slim,
  count(*) AS job_runs,
  count(*) - count(dated_rate) AS unpriced_runs,
  sum(cost)::DOUBLE AS list_cost_usd,
  coalesce(sum(billed_min * dated_rate), 0)::DOUBLE AS dated_cost_usd
FROM (
  SELECT *, coalesce(
    (SELECT cost_per_min FROM runner_rates AS r
     WHERE r.os_category = j.os_category AND valid_from <= day
       AND runner_type = if(j.os_category = 'Linux' AND is_slim, 'slim', 'standard')
     ORDER BY valid_from DESC, rate_id DESC LIMIT 1),
    (SELECT cost_per_min FROM runner_rates AS r
     WHERE r.os_category = 'Linux' AND valid_from <= day AND runner_type = 'standard'
     ORDER BY valid_from DESC, rate_id DESC LIMIT 1)
  ) AS dated_rate
  FROM priced_jobs AS j
  WHERE day IS NOT NULL
)
GROUP BY ALL
