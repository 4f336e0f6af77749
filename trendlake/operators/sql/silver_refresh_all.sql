-- requires: silver_repos, silver_models, silver_papers
-- Raw and Silver rows per source after the three Silver refreshes.
SELECT 'github' AS source, (SELECT count(*) FROM repo_records) AS raw_rows, (SELECT count(*) FROM silver_repos) AS silver_rows, 'ok' AS status
UNION ALL SELECT 'huggingface', (SELECT count(*) FROM model_records), (SELECT count(*) FROM silver_models), 'ok'
UNION ALL SELECT 'arxiv', (SELECT count(*) FROM paper_records), (SELECT count(*) FROM silver_papers), 'ok'
