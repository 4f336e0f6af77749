-- requires: silver_repos, silver_models
-- Rows per source and date of Silver repos and models after one date is recomputed: the same
-- as the full refresh, since each date is deduplicated on its own.
SELECT 'github' AS source, batch_date, count(*) AS rows FROM silver_repos GROUP BY batch_date
UNION ALL
SELECT 'huggingface', batch_date, count(*) FROM silver_models GROUP BY batch_date
