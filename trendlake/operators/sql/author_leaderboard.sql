-- requires: silver_models
-- The 25 model authors with the most downloads of high-quality models.
SELECT author, model_count, total_downloads, total_likes, top_model_downloads,
       CAST((2 * total_downloads + model_count) // (2 * model_count) AS DOUBLE) AS avg_downloads,
       CAST(round(log10(total_downloads + 1) * total_likes) AS DOUBLE) AS influence_score,
       CAST(dense_rank() OVER (ORDER BY total_downloads DESC) AS INTEGER) AS download_rank
FROM (
  SELECT author, count(*) AS model_count, CAST(sum(downloads) AS BIGINT) AS total_downloads, CAST(sum(likes) AS BIGINT) AS total_likes,
         max(downloads) AS top_model_downloads
  FROM silver_models WHERE is_high_quality GROUP BY author
)
ORDER BY total_downloads DESC, author ASC
LIMIT 25
