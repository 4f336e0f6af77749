-- requires: silver_repos, silver_models, silver_papers
-- Raw rows, Silver rows and drop rates per source.
SELECT source, raw_count, silver_count, raw_count - silver_count AS dropped,
       CASE WHEN raw_count > 0 THEN ((2000 * silver_count + raw_count) // (2 * raw_count)) / 10.0 ELSE 0.0 END AS kept_pct,
       100.0 - CASE WHEN raw_count > 0 THEN ((2000 * silver_count + raw_count) // (2 * raw_count)) / 10.0 ELSE 0.0 END AS dropped_pct
FROM (
  SELECT 'github' AS source, (SELECT count(*) FROM repo_records) AS raw_count, (SELECT count(*) FROM silver_repos) AS silver_count
  UNION ALL
  SELECT 'huggingface', (SELECT count(*) FROM model_records), (SELECT count(*) FROM silver_models)
  UNION ALL
  SELECT 'arxiv', (SELECT count(*) FROM paper_records), (SELECT count(*) FROM silver_papers)
)
