-- requires: raw_records, silver_repos, silver_models, silver_papers, top_repos, topic_trends, org_leaderboard, top_models, author_leaderboard, task_summary, category_trends, prolific_authors, cross_disciplinary, executive_kpis
-- Rows loaded per serving fact after rebuilding Silver and Gold from the envelope files.
SELECT 'fact_github_trends' AS table_name, 'ok' AS status, (SELECT count(*) FROM top_repos) AS rows
UNION ALL SELECT 'fact_topic_trends', 'ok', (SELECT count(*) FROM topic_trends)
UNION ALL SELECT 'fact_org_leaderboard', 'ok', (SELECT count(*) FROM org_leaderboard)
UNION ALL SELECT 'fact_model_metrics', 'ok', (SELECT count(*) FROM top_models)
UNION ALL SELECT 'fact_author_leaderboard', 'ok', (SELECT count(*) FROM author_leaderboard)
UNION ALL SELECT 'fact_pipeline_summary', 'ok', (SELECT count(*) FROM task_summary)
UNION ALL SELECT 'fact_research_trends', 'ok', (SELECT count(*) FROM category_trends)
UNION ALL SELECT 'fact_author_metrics', 'ok', (SELECT count(*) FROM prolific_authors)
UNION ALL SELECT 'fact_cross_disciplinary', 'ok', (SELECT count(*) FROM cross_disciplinary)
UNION ALL SELECT 'fact_executive_kpis', 'ok', (SELECT count(*) FROM executive_kpis)
