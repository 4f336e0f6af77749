-- Cleaned tag occurrences of high-quality models per task and batch date, densely ranked.
WITH cast_models AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(downloads), '[+-]?[0-9]+') THEN TRY_CAST(trim(downloads) AS BIGINT) END AS downloads_n,
    TRY_CAST(batch_date AS DATE) AS batch_day
  FROM model_records
), best AS (
  SELECT * FROM (
    SELECT model_id, lower(trim(pipeline_tag)) AS pipeline_tag, coalesce(downloads_n, 0) AS downloads, batch_day AS batch_date,
           list_distinct(list_filter(coalesce(tags, []::VARCHAR[]), lambda t: t IS NOT NULL AND NOT starts_with(t, 'region:')
             AND NOT starts_with(t, 'deploy:') AND NOT starts_with(t, 'base_model:'))) AS clean_tags,
           row_number() OVER (PARTITION BY model_id, batch_day ORDER BY coalesce(downloads_n, 0) DESC, ingested_at DESC NULLS LAST,
             file_name DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM cast_models WHERE model_id IS NOT NULL
  ) WHERE rn = 1 AND pipeline_tag IS NOT NULL AND downloads > 100
), counts AS (
  SELECT pipeline_tag, batch_date, tag, count(*) AS occurrences
  FROM (SELECT pipeline_tag, batch_date, unnest(clean_tags) AS tag FROM best)
  GROUP BY pipeline_tag, batch_date, tag
)
SELECT pipeline_tag, batch_date, tag, occurrences,
       CAST(dense_rank() OVER (PARTITION BY pipeline_tag, batch_date ORDER BY occurrences DESC) AS INTEGER) AS tag_rank
FROM counts
