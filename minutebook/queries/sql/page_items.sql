-- uses: parsed_pages
SELECT source, page_id, repo,
  (page ->> 'total_count')::INTEGER AS total_count,
  generate_subscripts(items, 1)::INTEGER AS item_no,
  unnest(items) AS item
FROM parsed_pages
