-- requires: silver_envelopes
-- Per readable source and date of the default range: records over its files against the minimum.
SELECT g.source, g.batch_date, CAST(r.n_records AS BIGINT) AS n_records,
       CAST(CASE WHEN g.source IN ('github', 'huggingface', 'arxiv') THEN 50 ELSE 10 END AS BIGINT) AS min_records,
       r.n_records >= CASE WHEN g.source IN ('github', 'huggingface', 'arxiv') THEN 50 ELSE 10 END AS passed
FROM set_grid g JOIN readable_sets r ON g.source = r.source AND g.batch_date = r.batch_date
WHERE r.all_readable
