-- requires: topic_trends
-- The best-ranked topics for the dashboard (default limit 20).
SELECT topic, repo_count, total_stars, avg_stars_per_repo, topic_rank
FROM topic_trends ORDER BY topic_rank ASC, topic ASC LIMIT 20
