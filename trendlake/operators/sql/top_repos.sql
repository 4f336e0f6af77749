-- requires: silver_repos
-- The 100 high-quality repo rows with the highest stars + 2 * forks, with the dense rank and
-- percentile over all high-quality rows.
SELECT full_name, owner_login AS owner, language, stars, forks, engagement_score, topics_count, license,
       batch_date, CAST(engagement_rank AS INTEGER) AS engagement_rank, engagement_percentile
FROM (
  SELECT *, dense_rank() OVER (ORDER BY engagement_score DESC) AS engagement_rank,
         CASE WHEN count(*) OVER () > 1 THEN percent_rank() OVER (ORDER BY engagement_score) ELSE 0.0 END AS engagement_percentile
  FROM (SELECT *, stars + 2 * forks AS engagement_score FROM silver_repos WHERE is_high_quality)
)
ORDER BY engagement_score DESC, repo_id ASC, batch_date DESC
LIMIT 100
