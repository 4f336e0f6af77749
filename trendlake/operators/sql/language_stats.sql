-- requires: silver_repos
-- Per language of high-quality repos: counts, star statistics, rank, share and running share.
SELECT language, repo_count, avg_stars, max_stars, total_forks, total_stars,
       CAST(dense_rank() OVER (ORDER BY repo_count DESC) AS INTEGER) AS language_rank,
       repo_count / sum(repo_count) OVER () AS share_pct,
       ((20000 * sum(repo_count) OVER (ORDER BY repo_count DESC, language ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         + sum(repo_count) OVER ()) // (2 * sum(repo_count) OVER ())) / 10000.0 AS cumulative_share
FROM (
  SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars, max(stars) AS max_stars,
         CAST(sum(forks) AS BIGINT) AS total_forks, CAST(sum(stars) AS BIGINT) AS total_stars
  FROM silver_repos WHERE is_high_quality AND language <> 'unknown' GROUP BY language
)
