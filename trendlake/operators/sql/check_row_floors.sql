-- requires: top_repos, top_models, category_trends, executive_kpis
-- Row counts of the key serving facts against their minimum rows.
SELECT table_name, row_count, min_rows, row_count >= min_rows AS passed
FROM (
  SELECT 'fact_github_trends' AS table_name, (SELECT count(*) FROM top_repos) AS row_count, CAST(50 AS BIGINT) AS min_rows
  UNION ALL SELECT 'fact_model_metrics', (SELECT count(*) FROM top_models), 10
  UNION ALL SELECT 'fact_research_trends', (SELECT count(*) FROM category_trends), 4
  UNION ALL SELECT 'fact_executive_kpis', (SELECT count(*) FROM executive_kpis), 1
)
