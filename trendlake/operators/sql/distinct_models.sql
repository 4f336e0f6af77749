-- Raw model rows and distinct model ids, NULL counting as one id.
SELECT count(*) AS total_rows, count(DISTINCT model_id) + max(CASE WHEN model_id IS NULL THEN 1 ELSE 0 END) AS distinct_models
FROM model_records
