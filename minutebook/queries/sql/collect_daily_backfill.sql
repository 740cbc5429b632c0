-- uses: record_pairs, listed_runs
WITH kept AS (
  SELECT min([page_id, item_no]) AS run_record, created_at::DATE AS day
  FROM listed_runs
  WHERE 'completed' IN (status, conclusion)
  GROUP BY repo, run_id, day
)
SELECT day::VARCHAR AS batch,
  count(DISTINCT repo) AS repos,
  count(DISTINCT run_record) AS runs,
  count(repo) AS jobs,
  coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec
FROM (SELECT DATE '2025-05-28' + range::INTEGER AS day FROM range(36))
LEFT JOIN (SELECT * FROM record_pairs JOIN kept USING (run_record)) USING (day)
GROUP BY day
