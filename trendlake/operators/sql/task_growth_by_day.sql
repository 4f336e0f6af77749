-- requires: silver_models
-- Per task and batch date: downloads of high-quality models and growth over the previous date.
SELECT pipeline_tag, batch_date, model_count, total_downloads, prev_total_downloads,
       CASE WHEN prev_total_downloads <> 0 THEN (total_downloads - prev_total_downloads) / prev_total_downloads END AS growth_rate
FROM (
  SELECT *, lag(total_downloads) OVER (PARTITION BY pipeline_tag ORDER BY batch_date) AS prev_total_downloads
  FROM (
    SELECT pipeline_tag, batch_date, count(*) AS model_count, CAST(sum(downloads) AS BIGINT) AS total_downloads
    FROM silver_models WHERE is_high_quality GROUP BY pipeline_tag, batch_date
  )
)
