-- uses: page_items
SELECT page_id, item_no, repo,
  (item ->> 'run_id')::BIGINT AS run_id,
  (item ->> 'id')::BIGINT AS job_id,
  nullif(item ->> 'name', '') AS job_name,
  nullif(array_to_string(labels, ';'), '') AS runner_label,
  coalesce(
    [l FOR l IN labels IF regexp_matches(l, '(?i)ubuntu|windows|macos|linux')][1], 'unknown'
  ) AS runner_os,
  nullif(item ->> 'runner_group_name', '') AS runner_group,
  nullif(item ->> 'status', '') AS status,
  nullif(item ->> 'conclusion', '') AS conclusion,
  times[1] AS job_started_at,
  times[2] AS job_completed_at,
  coalesce(date_diff('second', times[1], times[2]), 0)::INTEGER AS duration_sec
FROM (
  SELECT *, (item -> 'labels')::VARCHAR[] AS labels, [
    try_strptime(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ')
    FOR t IN [item ->> 'started_at', item ->> 'completed_at']
  ] AS times
  FROM page_items
  WHERE source = 'job_pages'
)
