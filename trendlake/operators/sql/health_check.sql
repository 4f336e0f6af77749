-- requires: top_repos, top_models, category_trends, executive_kpis
-- KPI freshness today (UTC) and minimum rows of the key facts, one row per check.
SELECT 'freshness' AS check_name, CAST(date_diff('day', max(batch_date), current_date) AS BIGINT) AS value,
       CAST(2 AS BIGINT) AS threshold,
       coalesce(max(batch_date) IS NOT NULL AND date_diff('day', max(batch_date), current_date) <= 2, FALSE) AS passed
FROM executive_kpis
UNION ALL SELECT 'fact_github_trends', (SELECT count(*) FROM top_repos), 50, (SELECT count(*) FROM top_repos) >= 50
UNION ALL SELECT 'fact_model_metrics', (SELECT count(*) FROM top_models), 10, (SELECT count(*) FROM top_models) >= 10
UNION ALL SELECT 'fact_research_trends', (SELECT count(*) FROM category_trends), 4, (SELECT count(*) FROM category_trends) >= 4
UNION ALL SELECT 'fact_executive_kpis', (SELECT count(*) FROM executive_kpis), 1, (SELECT count(*) FROM executive_kpis) >= 1
