-- requires: silver_envelopes
-- Per readable source and date with records: required keys of the first record, and records lacking any.
WITH req AS (
  SELECT 'github' AS source, ['repo_id', 'name', 'stars'] AS keys
  UNION ALL SELECT 'huggingface', ['model_id', 'author', 'downloads']
  UNION ALL SELECT 'arxiv', ['paper_id', 'title', 'published']
), recs AS (
  SELECT e.source, e.batch_date, e.path, e.pos, e.rec,
         list_filter(req.keys, lambda k: NOT list_contains(CASE WHEN json_type(e.rec) = 'OBJECT' THEN json_keys(e.rec) ELSE [] END, k)) AS missing
  FROM env_records e JOIN req ON e.source = req.source
), firsts AS (
  SELECT source, batch_date, arg_min(missing, path || '#' || lpad(CAST(pos AS VARCHAR), 12, '0')) AS missing_keys,
         count(*) FILTER (WHERE len(missing) > 0) AS records_missing
  FROM recs GROUP BY source, batch_date
)
SELECT g.source, g.batch_date, f.missing_keys, len(f.missing_keys) = 0 AS passed, CAST(f.records_missing AS BIGINT) AS records_missing
FROM set_grid g JOIN readable_sets r ON g.source = r.source AND g.batch_date = r.batch_date
JOIN firsts f ON f.source = g.source AND f.batch_date = g.batch_date
WHERE r.all_readable AND r.n_records > 0
