-- The ten names appearing on the most raw paper rows.
SELECT author, count(*) AS paper_count FROM (SELECT unnest(authors) AS author FROM paper_records)
WHERE author IS NOT NULL GROUP BY author ORDER BY paper_count DESC, author ASC LIMIT 10
