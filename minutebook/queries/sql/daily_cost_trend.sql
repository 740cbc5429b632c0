-- uses: priced_jobs
WITH calendar AS (
  SELECT repo, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM priced_jobs
  GROUP BY repo
), days AS (
  SELECT repo, day, count(cost) AS job_runs, coalesce(sum(cost), 0) AS cost
  FROM calendar LEFT JOIN priced_jobs USING (repo, day)
  GROUP BY ALL
)
SELECT repo, day, job_runs,
  cost::DOUBLE AS cost_usd,
  (sum(cost) OVER (w ROWS 6 PRECEDING))::DOUBLE AS week_usd,
  (sum(cost) OVER (PARTITION BY repo, year(day), month(day) ORDER BY day))::DOUBLE
    AS month_to_date_usd,
  row_number() OVER w > 28 AND cost >= 1
    AND 28 * cost > 3 * sum(cost) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS is_spike
FROM days
WINDOW w AS (PARTITION BY repo ORDER BY day)
