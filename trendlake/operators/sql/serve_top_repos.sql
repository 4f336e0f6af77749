-- requires: top_repos
-- The best-ranked repositories for the dashboard table (default limit 20).
SELECT full_name, owner, language, stars, forks, engagement_score, engagement_rank, topics_count
FROM top_repos ORDER BY engagement_rank ASC, full_name ASC, batch_date DESC LIMIT 20
