-- requires: silver_repos
-- language_stats computed separately for each batch date.
SELECT batch_date, language, repo_count, avg_stars, max_stars, total_forks, total_stars,
       CAST(dense_rank() OVER (PARTITION BY batch_date ORDER BY repo_count DESC) AS INTEGER) AS language_rank,
       repo_count / sum(repo_count) OVER (PARTITION BY batch_date) AS share_pct,
       ((20000 * sum(repo_count) OVER (PARTITION BY batch_date ORDER BY repo_count DESC, language ASC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         + sum(repo_count) OVER (PARTITION BY batch_date)) // (2 * sum(repo_count) OVER (PARTITION BY batch_date))) / 10000.0
         AS cumulative_share
FROM (
  SELECT batch_date, language, count(*) AS repo_count, avg(stars) AS avg_stars, max(stars) AS max_stars,
         CAST(sum(forks) AS BIGINT) AS total_forks, CAST(sum(stars) AS BIGINT) AS total_stars
  FROM silver_repos WHERE is_high_quality AND language <> 'unknown' GROUP BY batch_date, language
)
