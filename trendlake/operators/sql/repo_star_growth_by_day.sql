-- requires: silver_repos
-- Stars and forks each repository gained since its previous batch date.
SELECT repo_id, full_name, batch_date, stars, forks,
       stars - lag(stars) OVER w AS star_gain,
       forks - lag(forks) OVER w AS fork_gain,
       CAST(batch_date - lag(batch_date) OVER w AS INTEGER) AS days_since_previous
FROM silver_repos
WINDOW w AS (PARTITION BY repo_id ORDER BY batch_date)
