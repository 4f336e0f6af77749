-- requires: top_models
-- The best-ranked models overall (no task chosen, default limit 10).
SELECT model_id, author, pipeline_tag, downloads, likes, rank_in_category, global_rank
FROM top_models ORDER BY global_rank ASC, model_id ASC, batch_date DESC LIMIT 10
