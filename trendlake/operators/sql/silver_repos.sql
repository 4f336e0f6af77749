-- Silver repos: parsed, cleaned, one row per (repo_id, batch_date) with the most stars.
cast_repos AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(stars), '[+-]?[0-9]+') THEN TRY_CAST(trim(stars) AS BIGINT) END AS stars_n,
    CASE WHEN regexp_full_match(trim(forks), '[+-]?[0-9]+') THEN TRY_CAST(trim(forks) AS BIGINT) END AS forks_n,
    CASE WHEN regexp_full_match(trim(watchers), '[+-]?[0-9]+') THEN TRY_CAST(trim(watchers) AS BIGINT) END AS watchers_n,
    CASE WHEN regexp_full_match(trim(open_issues), '[+-]?[0-9]+') THEN TRY_CAST(trim(open_issues) AS BIGINT) END AS open_issues_n,
    CASE WHEN regexp_full_match(trim(size_kb), '[+-]?[0-9]+') THEN TRY_CAST(trim(size_kb) AS BIGINT) END AS size_kb_n,
    CASE WHEN lower(trim(is_fork)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
         WHEN lower(trim(is_fork)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS is_fork_b,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(created_at) AS TIMESTAMPTZ) END AS created_ts,
    CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(updated_at) AS TIMESTAMPTZ) END AS updated_ts,
    TRY_CAST(batch_date AS DATE) AS batch_day
  FROM repo_records
),
clean_repos AS (
  SELECT
    repo_id, trim(name) AS name, trim(full_name) AS full_name, coalesce(description, '') AS description,
    coalesce(stars_n, 0) AS stars, coalesce(forks_n, 0) AS forks, coalesce(watchers_n, 0) AS watchers,
    coalesce(open_issues_n, 0) AS open_issues, lower(trim(coalesce(language, 'unknown'))) AS language,
    coalesce(topics, []::VARCHAR[]) AS topics, lower(trim(owner_login)) AS owner_login, owner_type,
    created_ts AS created_at, updated_ts AS updated_at, is_fork_b AS is_fork,
    coalesce(license, 'Unknown') AS license, coalesce(size_kb_n, 0) AS size_kb,
    batch_day AS batch_date, ingested_at, file_name, seq
  FROM cast_repos
  WHERE repo_id IS NOT NULL AND full_name IS NOT NULL
),
silver_repos AS (
  SELECT * EXCLUDE (ingested_at, file_name, seq, rn),
    CAST(len(topics) AS INTEGER) AS topics_count,
    (language <> 'unknown' AND stars > 0) AS is_high_quality
  FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, batch_date
      ORDER BY stars DESC, ingested_at DESC NULLS LAST, file_name DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM clean_repos
  ) WHERE rn = 1
)
