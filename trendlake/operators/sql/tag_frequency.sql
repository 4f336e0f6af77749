-- The fifteen most frequent raw model tags, uncleaned.
SELECT tag, count(*) AS occurrences FROM (SELECT unnest(tags) AS tag FROM model_records) WHERE tag IS NOT NULL
GROUP BY tag ORDER BY occurrences DESC, tag ASC LIMIT 15
