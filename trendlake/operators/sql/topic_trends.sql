-- requires: silver_repos
-- Occurrences and star totals of every topic of high-quality repos, densely ranked.
SELECT topic, repo_count, total_stars, total_stars // repo_count AS avg_stars_per_repo,
       CAST(dense_rank() OVER (ORDER BY repo_count DESC) AS INTEGER) AS topic_rank
FROM (
  SELECT topic, count(*) AS repo_count, CAST(sum(stars) AS BIGINT) AS total_stars
  FROM (SELECT unnest(topics) AS topic, stars FROM silver_repos WHERE is_high_quality)
  WHERE topic IS NOT NULL AND length(topic) > 2
  GROUP BY topic
)
