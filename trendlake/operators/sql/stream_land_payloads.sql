-- requires: first_seen_dedup
-- Records landed per source and day once every page has arrived: the first sightings.
SELECT source, batch_date, count(*) AS record_count FROM first_seen_dedup GROUP BY source, batch_date
