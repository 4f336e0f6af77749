-- requires: top_repos, language_stats, topic_trends, org_leaderboard, top_models, author_leaderboard, task_summary, category_trends, prolific_authors, cross_disciplinary, executive_kpis
-- Rows written per Gold table by a full refresh.
SELECT 'github_trends/top_repos' AS table_name, (SELECT count(*) FROM top_repos) AS row_count, 'ok' AS status
UNION ALL SELECT 'github_trends/language_stats', (SELECT count(*) FROM language_stats), 'ok'
UNION ALL SELECT 'github_trends/topic_trends', (SELECT count(*) FROM topic_trends), 'ok'
UNION ALL SELECT 'github_trends/org_leaderboard', (SELECT count(*) FROM org_leaderboard), 'ok'
UNION ALL SELECT 'ai_models/top_models', (SELECT count(*) FROM top_models), 'ok'
UNION ALL SELECT 'ai_models/author_leaderboard', (SELECT count(*) FROM author_leaderboard), 'ok'
UNION ALL SELECT 'ai_models/pipeline_summary', (SELECT count(*) FROM task_summary), 'ok'
UNION ALL SELECT 'research_trends/category_trends', (SELECT count(*) FROM category_trends), 'ok'
UNION ALL SELECT 'research_trends/prolific_authors', (SELECT count(*) FROM prolific_authors), 'ok'
UNION ALL SELECT 'research_trends/cross_disciplinary', (SELECT count(*) FROM cross_disciplinary), 'ok'
UNION ALL SELECT 'executive_metrics/kpis', (SELECT count(*) FROM executive_kpis), 'ok'
