-- requires: silver_models
-- Per model task: counts, download totals, rank, the next-higher task's total and share.
SELECT pipeline_tag, model_count, total_downloads, total_likes, total_downloads // model_count AS avg_downloads,
       max_downloads,
       CAST(dense_rank() OVER (ORDER BY total_downloads DESC) AS INTEGER) AS category_rank,
       lag(total_downloads) OVER (ORDER BY total_downloads DESC, pipeline_tag ASC) AS prev_category_downloads,
       ((200 * 100 * total_downloads + sum(total_downloads) OVER ()) // (2 * sum(total_downloads) OVER ())) / 100.0
         AS download_share_pct
FROM (
  SELECT pipeline_tag, count(*) AS model_count, CAST(sum(downloads) AS BIGINT) AS total_downloads, CAST(sum(likes) AS BIGINT) AS total_likes,
         max(downloads) AS max_downloads
  FROM silver_models WHERE is_high_quality GROUP BY pipeline_tag
)
