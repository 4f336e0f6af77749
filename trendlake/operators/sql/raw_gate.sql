-- requires: silver_envelopes
-- The raw gate for today (UTC): per source, files found, readable, enough records, keys present.
WITH src AS (SELECT unnest(['github', 'huggingface', 'arxiv']) AS source),
sets AS (SELECT * FROM readable_sets WHERE batch_date = current_date),
firsts AS (
  SELECT e.source,
         arg_min(list_filter(CASE e.source WHEN 'github' THEN ['repo_id', 'name', 'stars']
                                           WHEN 'huggingface' THEN ['model_id', 'author', 'downloads']
                                           ELSE ['paper_id', 'title', 'published'] END,
                             lambda k: NOT list_contains(CASE WHEN json_type(e.rec) = 'OBJECT' THEN json_keys(e.rec) ELSE [] END, k)),
                 e.path || '#' || lpad(CAST(e.pos AS VARCHAR), 12, '0')) AS missing
  FROM env_records e WHERE e.batch_date = current_date GROUP BY e.source
),
empties AS (
  SELECT source, count(*) FILTER (WHERE json_type(rec) = 'OBJECT' AND (
           SELECT count(*) FROM json_each(rec) v
           WHERE NOT (v.type = 'NULL' OR v.value::VARCHAR IN ('false', '""', '[]', '{}')
                      OR (v.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(v.value::VARCHAR AS DOUBLE) = 0))) = 0) AS n
  FROM env_records WHERE batch_date = current_date GROUP BY source
)
SELECT src.source,
       coalesce(s.file_count, 0) > 0 AS file_found,
       coalesce(s.all_readable, FALSE) AS readable,
       coalesce(s.all_readable AND s.n_records >= 50, FALSE) AS enough_records,
       coalesce(s.all_readable AND len(f.missing) = 0, FALSE) AS keys_present,
       CASE WHEN s.all_readable THEN CAST(coalesce(e.n, 0) AS BIGINT) END AS empty_records,
       coalesce(s.all_readable AND s.n_records >= 50 AND len(f.missing) = 0, FALSE) AS passed
FROM src LEFT JOIN sets s ON s.source = src.source
LEFT JOIN firsts f ON f.source = src.source
LEFT JOIN empties e ON e.source = src.source
