-- Silver papers: parsed and cleaned, the newest version of each paper over all batches.
cast_papers AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(published), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(published) AS TIMESTAMPTZ) END AS published_ts,
    CASE WHEN regexp_full_match(trim(updated), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(trim(updated) AS TIMESTAMPTZ) END AS updated_ts,
    TRY_CAST(batch_date AS DATE) AS batch_day
  FROM paper_records
),
clean_papers AS (
  SELECT
    paper_id,
    trim(regexp_replace(regexp_replace(title, '\\[A-Za-z]+\{([^}]*)\}', '\1', 'g'), '\$[^$]*\$', '', 'g')) AS title,
    upper(trim(primary_category)) AS primary_category,
    coalesce(categories, []::VARCHAR[]) AS categories,
    CAST(coalesce(len(authors), 0) AS INTEGER) AS author_count,
    authors,
    (len(list_distinct(coalesce(categories, []::VARCHAR[])))
      + CASE WHEN len(list_filter(coalesce(categories, []::VARCHAR[]), lambda c: c IS NULL)) > 0 THEN 1 ELSE 0 END) > 1
      AS is_cross_disciplinary,
    CAST(year(published_ts) AS INTEGER) AS pub_year,
    updated_ts, batch_day AS batch_date, ingested_at, file_name, seq
  FROM cast_papers
  WHERE paper_id IS NOT NULL AND title IS NOT NULL
),
silver_papers AS (
  SELECT * EXCLUDE (ingested_at, file_name, seq, rn),
    (length(title) > 10 AND pub_year IS NOT NULL AND author_count > 0) AS is_high_quality
  FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id
      ORDER BY updated_ts DESC NULLS LAST, batch_date DESC NULLS LAST, ingested_at DESC NULLS LAST,
               file_name DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM clean_papers
  ) WHERE rn = 1
)
