-- uses: priced_jobs
SELECT p.os_category, p.runner_type,
  p.rate::DOUBLE AS cost_per_min,
  count(j.billed_min) AS job_runs,
  coalesce(sum(j.billed_min), 0)::BIGINT AS billed_min,
  coalesce(sum(j.cost), 0)::DOUBLE AS cost_usd
FROM (
  VALUES ('Linux', 'standard', 0.006), ('Linux', 'slim', 0.002),
    ('Windows', 'standard', 0.010), ('macOS', 'standard', 0.062)
) AS p (os_category, runner_type, rate)
LEFT JOIN priced_jobs AS j ON j.os_category = p.os_category AND j.rate = p.rate
GROUP BY ALL
