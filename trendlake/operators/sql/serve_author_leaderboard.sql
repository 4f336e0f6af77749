-- requires: author_leaderboard
-- The best-ranked model authors for the dashboard (default limit 15).
SELECT author, model_count, total_downloads, total_likes, influence_score, download_rank
FROM author_leaderboard ORDER BY download_rank ASC, author ASC LIMIT 15
