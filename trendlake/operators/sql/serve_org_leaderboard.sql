-- requires: org_leaderboard
-- The best-ranked organisations for the dashboard (default limit 15).
SELECT organization, repo_count, total_stars, total_forks, org_rank
FROM org_leaderboard ORDER BY org_rank ASC, organization ASC LIMIT 15
