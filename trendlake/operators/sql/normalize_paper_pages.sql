-- Paper listing pages to one flat paper record per element; the category is the one requested.
WITH pages AS (
  SELECT batch_date, request_seq, request_label, page,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
  FROM api_pages WHERE source = 'arxiv'
), items AS (
  SELECT batch_date, request_seq, request_label, page, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
         unnest(items) AS it
  FROM pages WHERE items IS NOT NULL
)
SELECT batch_date, request_seq, page, pos,
       json_extract_string(it, '$.entry_id') AS paper_id,
       json_extract_string(it, '$.title') AS title,
       CASE WHEN left(json_extract_string(it, '$.summary'), 500) <> '' THEN left(json_extract_string(it, '$.summary'), 500) END AS summary,
       CASE WHEN json_type(it, '$.authors') = 'ARRAY'
            THEN list_transform(json_extract(it, '$.authors[*]'), lambda a: json_extract_string(a, '$.name')) END AS authors,
       request_label AS primary_category,
       CAST(json_extract(it, '$.categories') AS VARCHAR[]) AS categories,
       json_extract_string(it, '$.published') AS published,
       json_extract_string(it, '$.updated') AS updated,
       json_extract_string(it, '$.doi') AS doi,
       json_extract_string(it, '$.pdf_url') AS pdf_url,
       json_extract_string(it, '$.comment') AS comment
FROM items
