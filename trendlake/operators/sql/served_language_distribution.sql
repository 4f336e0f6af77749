-- requires: top_repos
-- Rows and star total per known language among the loaded top repositories.
SELECT language, count(*) AS repo_count, CAST(sum(stars) AS BIGINT) AS total_stars
FROM top_repos WHERE language IS NOT NULL AND language <> 'unknown' GROUP BY language
