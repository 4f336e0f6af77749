-- requires: silver_repos, silver_models, silver_papers
-- One headline row over the high-quality rows of the three Silver tables.
SELECT r.total_repos, r.total_stars, r.total_forks, r.max_repo_stars, r.unique_languages, r.unique_owners,
       m.total_models, m.total_downloads, m.total_likes, m.max_model_downloads, m.unique_authors, m.unique_pipeline_types,
       p.total_papers, p.avg_authors_per_paper, p.unique_categories, p.cross_disciplinary_papers,
       (SELECT full_name FROM silver_repos WHERE is_high_quality ORDER BY stars DESC, repo_id ASC, batch_date DESC LIMIT 1) AS top_repo_name,
       (SELECT stars FROM silver_repos WHERE is_high_quality ORDER BY stars DESC, repo_id ASC, batch_date DESC LIMIT 1) AS top_repo_stars,
       (SELECT model_id FROM silver_models WHERE is_high_quality ORDER BY downloads DESC, model_id ASC, batch_date DESC LIMIT 1) AS top_model_id,
       (SELECT downloads FROM silver_models WHERE is_high_quality ORDER BY downloads DESC, model_id ASC, batch_date DESC LIMIT 1) AS top_model_downloads_val,
       (SELECT primary_category FROM silver_papers WHERE is_high_quality GROUP BY primary_category
          ORDER BY count(*) DESC, primary_category ASC NULLS LAST LIMIT 1) AS top_research_category,
       (SELECT max(batch_date) FROM silver_repos) AS batch_date
FROM (SELECT count(*) AS total_repos, CAST(sum(stars) AS BIGINT) AS total_stars, CAST(sum(forks) AS BIGINT) AS total_forks, max(stars) AS max_repo_stars,
             count(DISTINCT language) AS unique_languages, count(DISTINCT owner_login) AS unique_owners
      FROM silver_repos WHERE is_high_quality) r,
     (SELECT count(*) AS total_models, CAST(sum(downloads) AS BIGINT) AS total_downloads, CAST(sum(likes) AS BIGINT) AS total_likes,
             max(downloads) AS max_model_downloads, count(DISTINCT author) AS unique_authors,
             count(DISTINCT pipeline_tag) AS unique_pipeline_types
      FROM silver_models WHERE is_high_quality) m,
     (SELECT count(*) AS total_papers, avg(author_count) AS avg_authors_per_paper,
             count(DISTINCT primary_category) AS unique_categories,
             count(*) FILTER (WHERE is_cross_disciplinary) AS cross_disciplinary_papers
      FROM silver_papers WHERE is_high_quality) p
