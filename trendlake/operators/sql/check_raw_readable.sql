-- requires: silver_envelopes
-- Per source and date of the default range: envelope files exist and all parse as JSON objects.
SELECT g.source, g.batch_date, coalesce(r.file_count, 0) AS file_count, coalesce(r.file_count, 0) > 0 AS file_found,
       coalesce(r.all_readable, FALSE) AS readable, coalesce(r.all_readable, FALSE) AS passed
FROM set_grid g LEFT JOIN readable_sets r ON g.source = r.source AND g.batch_date = r.batch_date
