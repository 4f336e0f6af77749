-- requires: normalize_repo_pages, normalize_model_pages, normalize_paper_pages
-- The first sighting of every entity per source and day, in request, page, position order.
SELECT source, batch_date, id, request_seq, page, pos, request_label
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, batch_date, id ORDER BY request_seq, page, pos) AS rn
  FROM (
    SELECT 'github' AS source, batch_date, CAST(repo_id AS VARCHAR) AS id, request_seq, page, pos, request_label FROM normalize_repo_pages
    UNION ALL
    SELECT 'huggingface', batch_date, model_id, request_seq, page, pos, pipeline_tag FROM normalize_model_pages
    UNION ALL
    SELECT 'arxiv', batch_date, paper_id, request_seq, page, pos, primary_category FROM normalize_paper_pages
  )
) WHERE rn = 1
