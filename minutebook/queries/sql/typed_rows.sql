-- Every raw row with its 18 columns typed; an empty or unreadable value is null.
SELECT
  nullif(repo, '') AS repo,
  nullif(workflow_name, '') AS workflow_name,
  nullif(workflow_file, '') AS workflow_file,
  try_cast(regexp_extract(run_id, '^-?[0-9]+$') AS BIGINT) AS run_id,
  try_cast(regexp_extract(run_number, '^-?[0-9]+$') AS INTEGER) AS run_number,
  nullif(event, '') AS event,
  nullif(branch, '') AS branch,
  times[1] AS run_started_at,
  try_cast(regexp_extract(job_id, '^-?[0-9]+$') AS BIGINT) AS job_id,
  nullif(job_name, '') AS job_name,
  nullif(runner_label, '') AS runner_label,
  nullif(runner_os, '') AS runner_os,
  nullif(runner_group, '') AS runner_group,
  nullif(status, '') AS status,
  nullif(conclusion, '') AS conclusion,
  times[2] AS job_started_at,
  times[3] AS job_completed_at,
  try_cast(regexp_extract(duration_sec, '^-?[0-9]+$') AS INTEGER) AS duration_sec,
  batch,
  make_timestamp(epoch_us(fetched_at)) AS fetched_at,
  raw
FROM (
  SELECT *, raw, [
    try_strptime(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ')
    FOR t IN [
      if(s LIKE '0000%', NULL, s) FOR s IN [run_started_at, job_started_at, job_completed_at]
    ]
  ] AS times
  FROM job_rows AS raw
)
