-- uses: valid_rows
WITH results AS (
  SELECT DISTINCT job_id, job_completed_at, conclusion,
    CASE
      WHEN regexp_matches(runner_os, '(?i)ubuntu|linux') THEN 'Linux'
      WHEN regexp_matches(runner_os, '(?i)windows') THEN 'Windows'
      WHEN regexp_matches(runner_os, '(?i)macos') THEN 'macOS'
      ELSE 'Other'
    END AS os_category
  FROM valid_rows
  WHERE job_id IS NOT NULL AND job_completed_at IS NOT NULL
    AND conclusion IN ('success', 'failure')
)
SELECT os_category,
  date_trunc('hour', job_completed_at) - to_hours(back) AS window_start,
  count(*) AS total,
  count(*) FILTER (conclusion = 'failure') AS failures,
  failures / total AS fail_share,
  total >= 10 AND failures >= 0.3 * total AS alert
FROM (SELECT *, unnest([0, 1]) AS back FROM results)
GROUP BY os_category, window_start
