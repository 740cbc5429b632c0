-- uses: valid_rows
WITH copies AS (
  SELECT * EXCLUDE (fetched_at) FROM valid_rows WHERE job_id IS NOT NULL
), versions AS (
  SELECT job_id, to_json(v) AS version FROM (SELECT DISTINCT * EXCLUDE (batch) FROM copies) AS v
), cells AS (
  SELECT job_id, version,
    unnest(json_keys(version)) AS name,
    generate_subscripts(json_keys(version), 1) AS place
  FROM versions
), differing AS (
  SELECT job_id, name, place, count(*) AS versions
  FROM cells
  GROUP BY job_id, name, place
  HAVING count(DISTINCT json_extract(version, name)) > 1
)
SELECT job_id, copies, versions, batches, string_agg(name, ',' ORDER BY place) AS differing_columns
FROM differing
JOIN (SELECT job_id, count(*) AS copies, count(DISTINCT batch) AS batches FROM copies GROUP BY ALL)
  USING (job_id)
GROUP BY ALL
