-- Envelope files parsed: one row per file in an envelope set, and one row per record.
env_files AS (
  SELECT path, body,
         regexp_extract(path, '^([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.(.*\.)?json$', 1) AS set_source,
         regexp_extract(path, '^([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.(.*\.)?json$', 2) AS name_source,
         TRY_CAST(regexp_extract(path, '^([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.(.*\.)?json$', 3) AS DATE) AS set_date,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS readable
  FROM raw_files
),
env_sets AS (
  SELECT path, set_source AS source, set_date AS batch_date, readable,
         CASE WHEN readable THEN CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records[*]') END END AS recs
  FROM env_files
  WHERE set_source <> '' AND set_source = name_source AND set_date IS NOT NULL
),
env_records AS (
  SELECT source, batch_date, path, CAST(generate_subscripts(recs, 1) AS INTEGER) AS pos, unnest(recs) AS rec
  FROM env_sets WHERE recs IS NOT NULL
),
set_grid AS (
  SELECT s.source, CAST(d AS DATE) AS batch_date
  FROM (SELECT unnest(['github', 'huggingface', 'arxiv']) AS source) s,
       (SELECT unnest(generate_series(DATE '2026-07-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)
),
readable_sets AS (
  SELECT source, batch_date, count(*) AS file_count, bool_and(readable) AS all_readable,
         sum(coalesce(len(recs), 0)) AS n_records
  FROM env_sets GROUP BY source, batch_date
)
