-- requires: silver_repos
-- The ten Silver repo rows with the most stars, quality flag ignored.
SELECT repo_id, full_name, language, stars, batch_date FROM silver_repos
ORDER BY stars DESC, repo_id ASC, batch_date DESC LIMIT 10
