-- uses: page_items
SELECT page_id, item_no, repo,
  (item ->> 'id')::BIGINT AS run_id,
  (item ->> 'run_number')::INTEGER AS run_number,
  nullif(item ->> 'name', '') AS workflow_name,
  nullif(string_split(item ->> 'path', '/')[-1], '') AS workflow_file,
  nullif(item ->> 'event', '') AS event,
  nullif(item ->> 'head_branch', '') AS branch,
  nullif(item ->> 'status', '') AS status,
  nullif(item ->> 'conclusion', '') AS conclusion,
  times[1] AS created_at,
  times[2] AS run_started_at
FROM (
  SELECT *, [
    try_strptime(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ')
    FOR t IN [item ->> 'created_at', item ->> 'run_started_at']
  ] AS times
  FROM page_items
  WHERE source = 'run_pages'
)
