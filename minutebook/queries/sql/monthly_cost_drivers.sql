-- uses: priced_jobs
WITH months AS (
  SELECT repo, month, 12 * year(day) + month(day) AS month_no,
    count(*) AS jobs, avg(billed_min) AS length, sum(cost)::DOUBLE / sum(billed_min) AS price,
    sum(cost)::DOUBLE AS cost_usd
  FROM priced_jobs
  WHERE day IS NOT NULL
  GROUP BY ALL
)
SELECT a.repo, a.month, a.cost_usd,
  coalesce(b.cost_usd, 0) AS previous_usd,
  a.jobs / b.jobs AS volume_factor,
  a.length / b.length AS length_factor,
  a.price / b.price AS price_factor
FROM months AS a
LEFT JOIN months AS b ON b.repo = a.repo AND b.month_no = a.month_no - 1
