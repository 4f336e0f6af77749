-- requires: silver_models
-- The ten Silver model rows with the most downloads, quality flag ignored.
SELECT model_id, author, pipeline_tag, downloads, batch_date FROM silver_models
ORDER BY downloads DESC, model_id ASC, batch_date DESC LIMIT 10
