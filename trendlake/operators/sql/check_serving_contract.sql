-- requires: silver_repos, silver_models, top_repos, topic_trends, org_leaderboard, top_models, author_leaderboard, task_summary, category_trends, prolific_authors, cross_disciplinary, executive_kpis
-- Violations of the serving tables' rules: NOT NULL columns, maximum lengths in characters and
-- unique keys, for the two dimensions (newest Silver row per entity) and the ten facts.
WITH dim_repositories AS (
  SELECT repo_id, full_name, owner_login AS owner, language, license FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY batch_date DESC) AS rn FROM silver_repos) WHERE rn = 1
), dim_models AS (
  SELECT model_id, author, model_name, pipeline_tag, library_name FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY batch_date DESC) AS rn FROM silver_models) WHERE rn = 1
), rules AS (
SELECT 'dim_repositories' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'dim_repositories', 'not_null:repo_id', (SELECT count(*) FROM dim_repositories WHERE repo_id IS NULL)
UNION ALL SELECT 'dim_repositories', 'not_null:full_name', (SELECT count(*) FROM dim_repositories WHERE full_name IS NULL)
UNION ALL SELECT 'dim_repositories', 'max_length:full_name', (SELECT count(*) FROM dim_repositories WHERE length(full_name) > 255)
UNION ALL SELECT 'dim_repositories', 'max_length:owner', (SELECT count(*) FROM dim_repositories WHERE length(owner) > 100)
UNION ALL SELECT 'dim_repositories', 'max_length:language', (SELECT count(*) FROM dim_repositories WHERE length(language) > 50)
UNION ALL SELECT 'dim_repositories', 'max_length:license', (SELECT count(*) FROM dim_repositories WHERE length(license) > 50)
UNION ALL SELECT 'dim_repositories', 'unique:repo_id', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_repositories GROUP BY repo_id))
UNION ALL SELECT 'dim_models' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'dim_models', 'not_null:model_id', (SELECT count(*) FROM dim_models WHERE model_id IS NULL)
UNION ALL SELECT 'dim_models', 'max_length:model_id', (SELECT count(*) FROM dim_models WHERE length(model_id) > 255)
UNION ALL SELECT 'dim_models', 'max_length:model_name', (SELECT count(*) FROM dim_models WHERE length(model_name) > 255)
UNION ALL SELECT 'dim_models', 'max_length:author', (SELECT count(*) FROM dim_models WHERE length(author) > 100)
UNION ALL SELECT 'dim_models', 'max_length:pipeline_tag', (SELECT count(*) FROM dim_models WHERE length(pipeline_tag) > 100)
UNION ALL SELECT 'dim_models', 'max_length:library_name', (SELECT count(*) FROM dim_models WHERE length(library_name) > 100)
UNION ALL SELECT 'dim_models', 'unique:model_id', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_models GROUP BY model_id))
UNION ALL SELECT 'fact_github_trends' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_github_trends', 'not_null:batch_date', (SELECT count(*) FROM top_repos WHERE batch_date IS NULL)
UNION ALL SELECT 'fact_github_trends', 'not_null:full_name', (SELECT count(*) FROM top_repos WHERE full_name IS NULL)
UNION ALL SELECT 'fact_github_trends', 'max_length:full_name', (SELECT count(*) FROM top_repos WHERE length(full_name) > 255)
UNION ALL SELECT 'fact_github_trends', 'max_length:owner', (SELECT count(*) FROM top_repos WHERE length(owner) > 100)
UNION ALL SELECT 'fact_github_trends', 'max_length:language', (SELECT count(*) FROM top_repos WHERE length(language) > 50)
UNION ALL SELECT 'fact_github_trends', 'max_length:license', (SELECT count(*) FROM top_repos WHERE length(license) > 50)
UNION ALL SELECT 'fact_topic_trends' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_topic_trends', 'not_null:topic', (SELECT count(*) FROM topic_trends WHERE topic IS NULL)
UNION ALL SELECT 'fact_topic_trends', 'max_length:topic', (SELECT count(*) FROM topic_trends WHERE length(topic) > 100)
UNION ALL SELECT 'fact_org_leaderboard' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_org_leaderboard', 'not_null:organization', (SELECT count(*) FROM org_leaderboard WHERE organization IS NULL)
UNION ALL SELECT 'fact_org_leaderboard', 'max_length:organization', (SELECT count(*) FROM org_leaderboard WHERE length(organization) > 100)
UNION ALL SELECT 'fact_model_metrics' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_model_metrics', 'not_null:model_id', (SELECT count(*) FROM top_models WHERE model_id IS NULL)
UNION ALL SELECT 'fact_model_metrics', 'max_length:model_id', (SELECT count(*) FROM top_models WHERE length(model_id) > 255)
UNION ALL SELECT 'fact_model_metrics', 'max_length:author', (SELECT count(*) FROM top_models WHERE length(author) > 100)
UNION ALL SELECT 'fact_model_metrics', 'max_length:pipeline_tag', (SELECT count(*) FROM top_models WHERE length(pipeline_tag) > 100)
UNION ALL SELECT 'fact_model_metrics', 'max_length:library_name', (SELECT count(*) FROM top_models WHERE length(library_name) > 100)
UNION ALL SELECT 'fact_author_leaderboard' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_author_leaderboard', 'not_null:author', (SELECT count(*) FROM author_leaderboard WHERE author IS NULL)
UNION ALL SELECT 'fact_author_leaderboard', 'max_length:author', (SELECT count(*) FROM author_leaderboard WHERE length(author) > 100)
UNION ALL SELECT 'fact_pipeline_summary' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_pipeline_summary', 'not_null:pipeline_tag', (SELECT count(*) FROM task_summary WHERE pipeline_tag IS NULL)
UNION ALL SELECT 'fact_pipeline_summary', 'max_length:pipeline_tag', (SELECT count(*) FROM task_summary WHERE length(pipeline_tag) > 100)
UNION ALL SELECT 'fact_research_trends' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_research_trends', 'not_null:primary_category', (SELECT count(*) FROM category_trends WHERE primary_category IS NULL)
UNION ALL SELECT 'fact_research_trends', 'max_length:primary_category', (SELECT count(*) FROM category_trends WHERE length(primary_category) > 20)
UNION ALL SELECT 'fact_research_trends', 'max_length:category_label', (SELECT count(*) FROM category_trends WHERE length(category_label) > 100)
UNION ALL SELECT 'fact_author_metrics' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_author_metrics', 'not_null:author', (SELECT count(*) FROM prolific_authors WHERE author IS NULL)
UNION ALL SELECT 'fact_author_metrics', 'max_length:author', (SELECT count(*) FROM prolific_authors WHERE length(author) > 255)
UNION ALL SELECT 'fact_cross_disciplinary' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_cross_disciplinary', 'not_null:category_combo', (SELECT count(*) FROM cross_disciplinary WHERE category_combo IS NULL)
UNION ALL SELECT 'fact_cross_disciplinary', 'max_length:category_combo', (SELECT count(*) FROM cross_disciplinary WHERE length(category_combo) > 255)
UNION ALL SELECT 'fact_executive_kpis' AS table_name, 'exists' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_executive_kpis', 'not_null:batch_date', (SELECT count(*) FROM executive_kpis WHERE batch_date IS NULL)
UNION ALL SELECT 'fact_executive_kpis', 'max_length:top_repo_name', (SELECT count(*) FROM executive_kpis WHERE length(top_repo_name) > 255)
UNION ALL SELECT 'fact_executive_kpis', 'max_length:top_model_id', (SELECT count(*) FROM executive_kpis WHERE length(top_model_id) > 255)
UNION ALL SELECT 'fact_executive_kpis', 'max_length:top_research_category', (SELECT count(*) FROM executive_kpis WHERE length(top_research_category) > 20)
UNION ALL SELECT 'fact_executive_kpis', 'unique:batch_date', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM executive_kpis GROUP BY batch_date))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules
