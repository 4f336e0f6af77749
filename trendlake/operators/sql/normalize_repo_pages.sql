-- Repository search pages to one flat repository record per item; absent counters are 0.
WITH pages AS (
  SELECT batch_date, request_seq, request_label, page,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
              THEN json_extract(body, '$.items[*]') END END AS items
  FROM api_pages WHERE source = 'github'
), items AS (
  SELECT batch_date, request_seq, request_label, page, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
         unnest(items) AS it
  FROM pages WHERE items IS NOT NULL
)
SELECT batch_date, request_seq, request_label, page, pos,
       TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) AS repo_id,
       json_extract_string(it, '$.name') AS name,
       json_extract_string(it, '$.full_name') AS full_name,
       json_extract_string(it, '$.description') AS description,
       CASE WHEN json_extract(it, '$.stargazers_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.stargazers_count') AS BIGINT) END AS stars,
       CASE WHEN json_extract(it, '$.forks_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.forks_count') AS BIGINT) END AS forks,
       CASE WHEN json_extract(it, '$.watchers_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.watchers_count') AS BIGINT) END AS watchers,
       CASE WHEN json_extract(it, '$.open_issues_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.open_issues_count') AS BIGINT) END AS open_issues,
       json_extract_string(it, '$.language') AS language,
       CASE WHEN json_extract(it, '$.topics') IS NULL THEN []::VARCHAR[] ELSE CAST(json_extract(it, '$.topics') AS VARCHAR[]) END AS topics,
       CASE WHEN json_type(it, '$.owner') = 'OBJECT' THEN json_extract_string(it, '$.owner.login') END AS owner_login,
       CASE WHEN json_type(it, '$.owner') = 'OBJECT' THEN json_extract_string(it, '$.owner.type') END AS owner_type,
       json_extract_string(it, '$.created_at') AS created_at,
       json_extract_string(it, '$.updated_at') AS updated_at,
       json_extract_string(it, '$.pushed_at') AS pushed_at,
       CASE WHEN json_extract(it, '$.size') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(it, '$.size') AS BIGINT) END AS size_kb,
       CASE WHEN json_extract(it, '$.fork') IS NULL THEN FALSE ELSE TRY_CAST(json_extract_string(it, '$.fork') AS BOOLEAN) END AS is_fork,
       json_extract_string(it, '$.license.spdx_id') AS license,
       json_extract_string(it, '$.html_url') AS html_url
FROM items
