-- Raw paper rows per primary category as written, with the mean author count.
SELECT primary_category, count(*) AS paper_count, avg(len(authors)) AS avg_authors
FROM paper_records GROUP BY primary_category
