SELECT repo, count(*) AS mentions
FROM (
  SELECT replace(split_part(line, '#', 1), ' ', '') AS repo FROM repo_lines
  UNION ALL VALUES ('tazmirra-labs/mobile'), ('vorquell/monorepo')
)
WHERE repo <> ''
GROUP BY ALL
