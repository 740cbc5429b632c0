-- uses: parsed_pages
SELECT source, page_id, repo,
  make_timestamp(epoch_us(fetched_at)) AS fetched_at,
  CASE
    WHEN coalesce(body, '') = '' THEN 'empty'
    WHEN page IS NULL THEN 'unreadable'
    ELSE 'no_list'
  END AS reason,
  page ->> 'message' AS message
FROM parsed_pages
WHERE items IS NULL
