-- Raw repo rows, originals (flag false) and forks (the rest, unknown flags included).
SELECT count(*) AS total_repos,
       count(*) FILTER (WHERE lower(trim(is_fork)) IN ('false', 'f', 'no', 'n', '0')) AS original_repos,
       count(*) - count(*) FILTER (WHERE lower(trim(is_fork)) IN ('false', 'f', 'no', 'n', '0')) AS fork_repos
FROM repo_records
