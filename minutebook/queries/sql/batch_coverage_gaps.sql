WITH spans AS (
  SELECT outdir,
    try_cast(left(batch, 10) AS DATE) AS first_day,
    try_cast(right(batch, 10) AS DATE) AS last_day
  FROM batch_files
  WHERE file_name = 'jobs_all.csv' AND content <> ''
    AND regexp_full_match(batch, '\d{4}-\d\d-\d\d(_\d{4}-\d\d-\d\d)?')
), covered AS (
  SELECT DISTINCT outdir, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
  FROM spans
)
SELECT outdir, day + 1 AS gap_from, next_day - 1 AS gap_to, (next_day - day - 1)::INTEGER AS days
FROM (SELECT *, lead(day) OVER (PARTITION BY outdir ORDER BY day) AS next_day FROM covered)
WHERE next_day > day + 1
