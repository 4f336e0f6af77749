-- Record tables rebuilt from the envelope files: every record of every file that parses as one
-- JSON object, with the envelope's stated fields and JSON values taken as text. The names shadow
-- the landed record tables, so the Silver definitions that follow read these records instead.
rr_env AS (
  SELECT path,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.source') END AS source,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.batch_date') END AS batch_date,
         TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.record_count') END AS BIGINT) AS record_count,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.ingested_at') END AS ingested_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
              THEN json_extract(body, '$.records[*]') END END AS recs
  FROM raw_files
),
rr_recs AS (
  SELECT path, source, batch_date, record_count, ingested_at, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS seq,
         unnest(recs) AS rec
  FROM rr_env WHERE recs IS NOT NULL
),
repo_records AS (
  SELECT path AS file_name, batch_date, ingested_at, record_count, seq,
         TRY_CAST(json_extract_string(rec, '$.repo_id') AS BIGINT) AS repo_id,
         json_extract_string(rec, '$.name') AS name,
         json_extract_string(rec, '$.full_name') AS full_name,
         json_extract_string(rec, '$.description') AS description,
         json_extract_string(rec, '$.stars') AS stars,
         json_extract_string(rec, '$.forks') AS forks,
         json_extract_string(rec, '$.watchers') AS watchers,
         json_extract_string(rec, '$.open_issues') AS open_issues,
         json_extract_string(rec, '$.language') AS language,
         CASE WHEN json_type(rec, '$.topics') = 'ARRAY' THEN CAST(json_extract(rec, '$.topics') AS VARCHAR[]) END AS topics,
         json_extract_string(rec, '$.owner_login') AS owner_login,
         json_extract_string(rec, '$.owner_type') AS owner_type,
         json_extract_string(rec, '$.created_at') AS created_at,
         json_extract_string(rec, '$.updated_at') AS updated_at,
         json_extract_string(rec, '$.pushed_at') AS pushed_at,
         json_extract_string(rec, '$.size_kb') AS size_kb,
         json_extract_string(rec, '$.is_fork') AS is_fork,
         json_extract_string(rec, '$.license') AS license,
         json_extract_string(rec, '$.html_url') AS html_url
  FROM rr_recs WHERE source = 'github'
),
model_records AS (
  SELECT path AS file_name, batch_date, ingested_at, record_count, seq,
         json_extract_string(rec, '$.model_id') AS model_id,
         json_extract_string(rec, '$.author') AS author,
         json_extract_string(rec, '$.model_name') AS model_name,
         json_extract_string(rec, '$.pipeline_tag') AS pipeline_tag,
         json_extract_string(rec, '$.downloads') AS downloads,
         json_extract_string(rec, '$.likes') AS likes,
         CASE WHEN json_type(rec, '$.tags') = 'ARRAY' THEN CAST(json_extract(rec, '$.tags') AS VARCHAR[]) END AS tags,
         json_extract_string(rec, '$.library_name') AS library_name,
         json_extract_string(rec, '$.created_at') AS created_at,
         json_extract_string(rec, '$.last_modified') AS last_modified,
         json_extract_string(rec, '$.private') AS private,
         json_extract_string(rec, '$.gated') AS gated
  FROM rr_recs WHERE source = 'huggingface'
),
paper_records AS (
  SELECT path AS file_name, batch_date, ingested_at, record_count, seq,
         json_extract_string(rec, '$.paper_id') AS paper_id,
         json_extract_string(rec, '$.title') AS title,
         json_extract_string(rec, '$.summary') AS summary,
         CASE WHEN json_type(rec, '$.authors') = 'ARRAY' THEN CAST(json_extract(rec, '$.authors') AS VARCHAR[]) END AS authors,
         json_extract_string(rec, '$.primary_category') AS primary_category,
         CASE WHEN json_type(rec, '$.categories') = 'ARRAY' THEN CAST(json_extract(rec, '$.categories') AS VARCHAR[]) END AS categories,
         json_extract_string(rec, '$.published') AS published,
         json_extract_string(rec, '$.updated') AS updated,
         json_extract_string(rec, '$.doi') AS doi,
         json_extract_string(rec, '$.pdf_url') AS pdf_url,
         json_extract_string(rec, '$.comment') AS comment
  FROM rr_recs WHERE source = 'arxiv'
)
