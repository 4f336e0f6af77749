-- requires: first_seen_dedup
-- Records and envelope files per source and day (at most 10000 records per file).
SELECT source, batch_date, count(*) AS record_count, CAST((count(*) + 9999) // 10000 AS INTEGER) AS file_count
FROM first_seen_dedup GROUP BY source, batch_date
