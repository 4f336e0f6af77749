-- Model listing pages to one flat model record per element; the task is the one requested.
WITH pages AS (
  SELECT batch_date, request_seq, request_label, page,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
  FROM api_pages WHERE source = 'huggingface'
), items AS (
  SELECT batch_date, request_seq, request_label, page, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
         unnest(items) AS it
  FROM pages WHERE items IS NOT NULL
), ids AS (
  SELECT *, CASE WHEN json_extract_string(it, '$.modelId') <> '' THEN json_extract_string(it, '$.modelId')
                 ELSE coalesce(json_extract_string(it, '$.id'), '') END AS model_id
  FROM items
)
SELECT batch_date, request_seq, page, pos, model_id,
       CASE WHEN contains(model_id, '/') THEN split_part(model_id, '/', 1) ELSE model_id END AS author,
       CASE WHEN contains(model_id, '/') THEN string_split(model_id, '/')[-1] ELSE model_id END AS model_name,
       request_label AS pipeline_tag,
       CASE WHEN json_extract(it, '$.downloads') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.downloads') AS BIGINT) END AS downloads,
       CASE WHEN json_extract(it, '$.likes') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.likes') AS BIGINT) END AS likes,
       CASE WHEN json_extract(it, '$.tags') IS NULL THEN []::VARCHAR[] ELSE CAST(json_extract(it, '$.tags') AS VARCHAR[]) END AS tags,
       json_extract_string(it, '$.library_name') AS library_name,
       json_extract_string(it, '$.createdAt') AS created_at,
       json_extract_string(it, '$.lastModified') AS last_modified,
       CASE WHEN json_extract(it, '$.private') IS NULL THEN FALSE ELSE TRY_CAST(json_extract_string(it, '$.private') AS BOOLEAN) END AS private,
       CASE WHEN json_extract(it, '$.gated') IS NULL THEN 'false' ELSE json_extract_string(it, '$.gated') END AS gated
FROM ids
