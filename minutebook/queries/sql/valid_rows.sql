-- uses: typed_rows
-- The typed rows that have a repository and no unreadable number.
SELECT * EXCLUDE (raw)
FROM typed_rows
WHERE repo IS NOT NULL
  AND (run_id IS NOT NULL OR coalesce(raw.run_id, '') = '')
  AND (run_number IS NOT NULL OR coalesce(raw.run_number, '') = '')
  AND (job_id IS NOT NULL OR coalesce(raw.job_id, '') = '')
  AND (duration_sec IS NOT NULL OR coalesce(raw.duration_sec, '') = '')
