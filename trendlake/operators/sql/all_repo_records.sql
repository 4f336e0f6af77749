-- The records of both tables of repositories, under the name that the Silver definition reads.
repo_records AS (SELECT * FROM main.repo_records UNION ALL BY NAME SELECT * FROM main.watched_repos)
