-- requires: silver_repos, silver_models, silver_papers
-- The headline KPI row of every batch date with Silver repos: that date's repos and models,
-- and the papers as they stood that day (newest version among records dated up to it).
WITH days AS (SELECT DISTINCT batch_date FROM silver_repos),
paper_versions AS (
  SELECT d.batch_date AS day, c.*,
         row_number() OVER (PARTITION BY d.batch_date, c.paper_id ORDER BY c.updated_ts DESC NULLS LAST,
           c.batch_date DESC NULLS LAST, c.ingested_at DESC NULLS LAST, c.file_name DESC NULLS LAST, c.seq DESC NULLS LAST) AS rn
  FROM days d JOIN clean_papers c ON c.batch_date <= d.batch_date
),
papers_day AS (
  SELECT * FROM paper_versions WHERE rn = 1 AND length(title) > 10 AND pub_year IS NOT NULL AND author_count > 0
),
r AS (
  SELECT batch_date, count(*) AS total_repos, CAST(sum(stars) AS BIGINT) AS total_stars, CAST(sum(forks) AS BIGINT) AS total_forks, max(stars) AS max_repo_stars,
         count(DISTINCT language) AS unique_languages, count(DISTINCT owner_login) AS unique_owners
  FROM silver_repos WHERE is_high_quality GROUP BY batch_date
),
r_top AS (
  SELECT batch_date, full_name AS top_repo_name, stars AS top_repo_stars FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY stars DESC, repo_id ASC) AS rn
    FROM silver_repos WHERE is_high_quality) WHERE rn = 1
),
m AS (
  SELECT batch_date, count(*) AS total_models, CAST(sum(downloads) AS BIGINT) AS total_downloads, CAST(sum(likes) AS BIGINT) AS total_likes,
         max(downloads) AS max_model_downloads, count(DISTINCT author) AS unique_authors,
         count(DISTINCT pipeline_tag) AS unique_pipeline_types
  FROM silver_models WHERE is_high_quality GROUP BY batch_date
),
m_top AS (
  SELECT batch_date, model_id AS top_model_id, downloads AS top_model_downloads_val FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY downloads DESC, model_id ASC) AS rn
    FROM silver_models WHERE is_high_quality) WHERE rn = 1
),
p AS (
  SELECT day, count(*) AS total_papers, avg(author_count) AS avg_authors_per_paper,
         count(DISTINCT primary_category) AS unique_categories,
         count(*) FILTER (WHERE is_cross_disciplinary) AS cross_disciplinary_papers
  FROM papers_day GROUP BY day
),
p_top AS (
  SELECT day, primary_category AS top_research_category FROM (
    SELECT day, primary_category, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, primary_category ASC NULLS LAST) AS rn
    FROM papers_day GROUP BY day, primary_category) WHERE rn = 1
)
SELECT days.batch_date,
       coalesce(r.total_repos, 0) AS total_repos, r.total_stars, r.total_forks, r.max_repo_stars,
       coalesce(r.unique_languages, 0) AS unique_languages, coalesce(r.unique_owners, 0) AS unique_owners,
       coalesce(m.total_models, 0) AS total_models, m.total_downloads, m.total_likes, m.max_model_downloads,
       coalesce(m.unique_authors, 0) AS unique_authors, coalesce(m.unique_pipeline_types, 0) AS unique_pipeline_types,
       coalesce(p.total_papers, 0) AS total_papers, p.avg_authors_per_paper,
       coalesce(p.unique_categories, 0) AS unique_categories, coalesce(p.cross_disciplinary_papers, 0) AS cross_disciplinary_papers,
       r_top.top_repo_name, r_top.top_repo_stars, m_top.top_model_id, m_top.top_model_downloads_val,
       p_top.top_research_category
FROM days
LEFT JOIN r ON r.batch_date = days.batch_date
LEFT JOIN r_top ON r_top.batch_date = days.batch_date
LEFT JOIN m ON m.batch_date = days.batch_date
LEFT JOIN m_top ON m_top.batch_date = days.batch_date
LEFT JOIN p ON p.day = days.batch_date
LEFT JOIN p_top ON p_top.day = days.batch_date
