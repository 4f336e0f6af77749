-- requires: silver_repos
-- The 20 organisations whose high-quality repos have the most stars in total.
SELECT organization, repo_count, total_stars, total_forks, top_repo_stars,
       CAST((2 * total_stars + repo_count) // (2 * repo_count) AS DOUBLE) AS avg_stars,
       CAST(dense_rank() OVER (ORDER BY total_stars DESC) AS INTEGER) AS org_rank
FROM (
  SELECT owner_login AS organization, count(*) AS repo_count, CAST(sum(stars) AS BIGINT) AS total_stars, CAST(sum(forks) AS BIGINT) AS total_forks,
         max(stars) AS top_repo_stars
  FROM silver_repos WHERE is_high_quality AND owner_type = 'Organization' GROUP BY owner_login
)
ORDER BY total_stars DESC, organization ASC NULLS FIRST
LIMIT 20
