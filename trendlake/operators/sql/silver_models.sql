-- Silver models: parsed, cleaned, one row per (model_id, batch_date) with the most downloads.
cast_models AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(downloads), '[+-]?[0-9]+') THEN TRY_CAST(trim(downloads) AS BIGINT) END AS downloads_n,
    CASE WHEN regexp_full_match(trim(likes), '[+-]?[0-9]+') THEN TRY_CAST(trim(likes) AS BIGINT) END AS likes_n,
    TRY_CAST(batch_date AS DATE) AS batch_day
  FROM model_records
),
clean_models AS (
  SELECT
    model_id, lower(trim(coalesce(author, 'unknown'))) AS author, trim(model_name) AS model_name,
    lower(trim(pipeline_tag)) AS pipeline_tag, coalesce(downloads_n, 0) AS downloads,
    coalesce(likes_n, 0) AS likes, coalesce(library_name, 'unknown') AS library_name,
    CAST(len(list_distinct(list_filter(coalesce(tags, []::VARCHAR[]), lambda t: t IS NOT NULL
      AND NOT starts_with(t, 'region:') AND NOT starts_with(t, 'deploy:') AND NOT starts_with(t, 'base_model:')))) AS INTEGER) AS tags_count,
    batch_day AS batch_date, ingested_at, file_name, seq
  FROM cast_models
  WHERE model_id IS NOT NULL
),
silver_models AS (
  SELECT * EXCLUDE (ingested_at, file_name, seq, rn),
    (pipeline_tag IS NOT NULL AND downloads > 100) AS is_high_quality
  FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, batch_date
      ORDER BY downloads DESC, ingested_at DESC NULLS LAST, file_name DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM clean_models
  ) WHERE rn = 1
)
