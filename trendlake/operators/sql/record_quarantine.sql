-- requires: silver_repos, silver_models, silver_papers
-- Missing keys and unreadable values of all raw records, copies of a record counted once.
WITH models AS (
  SELECT *,
    CASE WHEN lower(trim(private)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN TRUE END AS private_b,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(created_at) AS TIMESTAMPTZ) END AS created_ts,
    CASE WHEN regexp_full_match(trim(last_modified), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(last_modified) AS TIMESTAMPTZ) END AS modified_ts
  FROM cast_models
),
checked AS (
  SELECT 'github' AS source, file_name, seq, repo_id IS NULL OR full_name IS NULL AS record_dropped, unnest([
    {'column_name': 'repo_id', 'problem': 'missing_key', 'raw_value': NULL::VARCHAR, 'found': repo_id IS NULL},
    {'column_name': 'full_name', 'problem': 'missing_key', 'raw_value': NULL::VARCHAR, 'found': full_name IS NULL},
    {'column_name': 'stars', 'problem': 'bad_value', 'raw_value': stars, 'found': stars IS NOT NULL AND stars_n IS NULL},
    {'column_name': 'forks', 'problem': 'bad_value', 'raw_value': forks, 'found': forks IS NOT NULL AND forks_n IS NULL},
    {'column_name': 'watchers', 'problem': 'bad_value', 'raw_value': watchers, 'found': watchers IS NOT NULL AND watchers_n IS NULL},
    {'column_name': 'open_issues', 'problem': 'bad_value', 'raw_value': open_issues, 'found': open_issues IS NOT NULL AND open_issues_n IS NULL},
    {'column_name': 'size_kb', 'problem': 'bad_value', 'raw_value': size_kb, 'found': size_kb IS NOT NULL AND size_kb_n IS NULL},
    {'column_name': 'is_fork', 'problem': 'bad_value', 'raw_value': is_fork, 'found': is_fork IS NOT NULL AND is_fork_b IS NULL},
    {'column_name': 'created_at', 'problem': 'bad_value', 'raw_value': created_at, 'found': created_at IS NOT NULL AND created_ts IS NULL},
    {'column_name': 'updated_at', 'problem': 'bad_value', 'raw_value': updated_at, 'found': updated_at IS NOT NULL AND updated_ts IS NULL}
  ]) AS p
  FROM cast_repos
  UNION ALL
  SELECT 'huggingface' AS source, file_name, seq, model_id IS NULL AS record_dropped, unnest([
    {'column_name': 'model_id', 'problem': 'missing_key', 'raw_value': NULL::VARCHAR, 'found': model_id IS NULL},
    {'column_name': 'downloads', 'problem': 'bad_value', 'raw_value': downloads, 'found': downloads IS NOT NULL AND downloads_n IS NULL},
    {'column_name': 'likes', 'problem': 'bad_value', 'raw_value': likes, 'found': likes IS NOT NULL AND likes_n IS NULL},
    {'column_name': 'private', 'problem': 'bad_value', 'raw_value': private, 'found': private IS NOT NULL AND private_b IS NULL},
    {'column_name': 'created_at', 'problem': 'bad_value', 'raw_value': created_at, 'found': created_at IS NOT NULL AND created_ts IS NULL},
    {'column_name': 'last_modified', 'problem': 'bad_value', 'raw_value': last_modified, 'found': last_modified IS NOT NULL AND modified_ts IS NULL}
  ]) AS p
  FROM models
  UNION ALL
  SELECT 'arxiv' AS source, file_name, seq, paper_id IS NULL OR title IS NULL AS record_dropped, unnest([
    {'column_name': 'paper_id', 'problem': 'missing_key', 'raw_value': NULL::VARCHAR, 'found': paper_id IS NULL},
    {'column_name': 'title', 'problem': 'missing_key', 'raw_value': NULL::VARCHAR, 'found': title IS NULL},
    {'column_name': 'published', 'problem': 'bad_value', 'raw_value': published, 'found': published IS NOT NULL AND published_ts IS NULL},
    {'column_name': 'updated', 'problem': 'bad_value', 'raw_value': updated, 'found': updated IS NOT NULL AND updated_ts IS NULL}
  ]) AS p
  FROM cast_papers
)
SELECT DISTINCT source, file_name, seq, p.column_name AS column_name, p.problem AS problem, p.raw_value AS raw_value, record_dropped
FROM checked
WHERE p.found
