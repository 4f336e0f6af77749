-- requires: silver_repos
-- topic_trends computed separately for each batch date.
SELECT batch_date, topic, repo_count, total_stars, total_stars // repo_count AS avg_stars_per_repo,
       CAST(dense_rank() OVER (PARTITION BY batch_date ORDER BY repo_count DESC) AS INTEGER) AS topic_rank
FROM (
  SELECT batch_date, topic, count(*) AS repo_count, CAST(sum(stars) AS BIGINT) AS total_stars
  FROM (SELECT batch_date, unnest(topics) AS topic, stars FROM silver_repos WHERE is_high_quality)
  WHERE topic IS NOT NULL AND length(topic) > 2
  GROUP BY batch_date, topic
)
