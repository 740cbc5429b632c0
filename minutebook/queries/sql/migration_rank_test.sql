-- uses: linux_successes
WITH timed AS (
  SELECT repo, job_name, is_slim, duration_sec FROM linux_successes WHERE duration_sec IS NOT NULL
), sizes AS (
  SELECT repo, job_name,
    sum(t - on_slim)::BIGINT AS m, sum(on_slim)::BIGINT AS n, sum(t * t * t - t) AS ties,
    count(*) AS durations
  FROM (
    SELECT repo, job_name, duration_sec, count(*) AS t, count(*) FILTER (is_slim) AS on_slim
    FROM timed
    GROUP BY ALL
  )
  GROUP BY ALL
), wins AS (
  SELECT repo, job_name, sum(sign(s.duration_sec::BIGINT - b.duration_sec) + 1) / 2 AS u
  FROM timed AS s JOIN timed AS b USING (repo, job_name)
  WHERE s.is_slim AND NOT b.is_slim
  GROUP BY ALL
)
SELECT repo, job_name, m AS std_runs, n AS slim_runs, u AS u_stat, u / (m * n) AS prob_slower,
  CASE WHEN durations > 1 THEN
    (u - m * n / 2) / sqrt(m * n / 12 * (m + n + 1 - ties / ((m + n) * (m + n - 1))))
  END AS z_score
FROM sizes JOIN wins USING (repo, job_name)
WHERE m >= 3 AND n >= 3
