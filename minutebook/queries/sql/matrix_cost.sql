-- uses: definition_costs
SELECT repo, workflow_file, family,
  count(*) AS variants,
  sum(job_runs)::BIGINT AS job_runs,
  sum(cost)::DOUBLE AS cost_usd,
  first(variant_name ORDER BY cost DESC, variant_name) AS top_variant,
  max(cost)::DOUBLE AS top_variant_usd
FROM (
  SELECT *,
    regexp_extract(job_name, '(?s)^(.*?) \((.*)\)$', 1) AS family,
    regexp_extract(job_name, '(?s)^(.*?) \((.*)\)$', 2) AS variant_name
  FROM definition_costs
  WHERE job_name LIKE '% (%)'
)
GROUP BY repo, workflow_file, family
HAVING count(*) >= 2
