-- uses: valid_rows
WITH starts AS (
  SELECT repo, branch, run_started_at AS started, count(DISTINCT run_id) AS runs
  FROM valid_rows
  WHERE branch IS NOT NULL AND run_id IS NOT NULL AND run_started_at IS NOT NULL
  GROUP BY ALL
), paused AS (
  SELECT *, started - lag(started) OVER (PARTITION BY repo, branch ORDER BY started) AS pause
  FROM starts
)
SELECT repo, branch, min(started) AS session_start, max(started) AS last_start,
  sum(runs)::BIGINT AS starts
FROM (
  SELECT *,
    count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY repo, branch ORDER BY started)
      AS session_no
  FROM paused
)
GROUP BY repo, branch, session_no
