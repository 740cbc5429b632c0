-- uses: priced_jobs, page_items
WITH stated AS (
  SELECT repo, last(item ->> '$.repository.private' ORDER BY page_id, item_no) AS private
  FROM page_items
  WHERE source = 'run_pages' AND (item ->> '$.repository.private') IS NOT NULL
  GROUP BY repo
)
SELECT repo,
  CASE private WHEN 'true' THEN 'private' WHEN 'false' THEN 'public' ELSE 'unknown' END
    AS visibility,
  count(*) AS job_runs,
  sum(cost)::DOUBLE AS list_cost_usd,
  sum(if(private = 'false', 0, cost))::DOUBLE AS billable_usd
FROM priced_jobs LEFT JOIN stated USING (repo)
GROUP BY ALL
