-- uses: typed_rows
SELECT batch, raw.job_id AS raw_job_id, column_name, raw_value, effect
FROM typed_rows, LATERAL (
  VALUES
    ('repo', raw.repo, 'row_dropped', repo IS NULL),
    ('run_id', raw.run_id, 'row_dropped', run_id IS NULL),
    ('run_number', raw.run_number, 'row_dropped', run_number IS NULL),
    ('job_id', raw.job_id, 'row_dropped', job_id IS NULL),
    ('duration_sec', raw.duration_sec, 'row_dropped', duration_sec IS NULL),
    ('run_started_at', raw.run_started_at, 'value_lost', run_started_at IS NULL),
    ('job_started_at', raw.job_started_at, 'value_lost', job_started_at IS NULL),
    ('job_completed_at', raw.job_completed_at, 'value_lost', job_completed_at IS NULL)
) AS field (column_name, raw_value, effect, is_lost)
WHERE is_lost AND (raw_value <> '' OR column_name = 'repo')
