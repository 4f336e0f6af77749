-- Records of every envelope file that parses as one JSON object, with the envelope fields.
WITH valid AS (
  SELECT path, body FROM raw_files WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE)
), env AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.source') END AS source, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.batch_date') END AS bd,
         TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.record_count') END AS BIGINT) AS record_count,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.ingested_at') END AS ingested_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records[*]') END END AS recs
  FROM valid
), recs AS (
  SELECT path, source, bd, record_count, ingested_at, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS seq,
         unnest(recs) AS rec
  FROM env WHERE recs IS NOT NULL
)
SELECT path, source, CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(bd AS DATE) END AS batch_date,
       record_count, ingested_at, seq,
       CASE WHEN json_type(rec) = 'OBJECT' THEN
         CASE source WHEN 'github' THEN json_extract_string(rec, '$.repo_id')
                     WHEN 'huggingface' THEN json_extract_string(rec, '$.model_id')
                     WHEN 'arxiv' THEN json_extract_string(rec, '$.paper_id') END
       END AS record_id
FROM recs
