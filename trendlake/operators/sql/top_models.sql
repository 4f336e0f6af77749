-- requires: silver_models
-- High-quality models ranked at most 5 by downloads within their task, with global dense rank
-- and download quartile taken over all high-quality rows.
SELECT model_id, author, pipeline_tag, downloads, likes, library_name, tags_count, batch_date,
       CAST(rank_in_category AS INTEGER) AS rank_in_category, CAST(global_rank AS INTEGER) AS global_rank,
       CAST(download_quartile AS INTEGER) AS download_quartile
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY pipeline_tag ORDER BY downloads DESC) AS rank_in_category,
         dense_rank() OVER (ORDER BY downloads DESC) AS global_rank,
         ntile(4) OVER (ORDER BY downloads ASC, model_id ASC, batch_date DESC) AS download_quartile
  FROM silver_models WHERE is_high_quality
)
WHERE rank_in_category <= 5
