-- requires: task_summary
-- All model tasks with counts, downloads and share, ranked.
SELECT pipeline_tag, model_count, total_downloads, download_share_pct, category_rank
FROM task_summary ORDER BY category_rank ASC, pipeline_tag ASC
