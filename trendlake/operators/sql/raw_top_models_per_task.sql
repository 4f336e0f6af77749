-- Raw model rows ranked in the top three by downloads within their task, gaps after ties.
SELECT pipeline_tag, model_id, d AS downloads, CAST(task_rank AS INTEGER) AS task_rank
FROM (SELECT *, rank() OVER (PARTITION BY pipeline_tag ORDER BY d DESC NULLS LAST) AS task_rank
      FROM (SELECT pipeline_tag, model_id,
                   CASE WHEN regexp_full_match(trim(downloads), '[+-]?[0-9]+') THEN TRY_CAST(trim(downloads) AS BIGINT) END AS d
            FROM model_records))
WHERE task_rank <= 3
