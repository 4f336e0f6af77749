-- requires: all_repo_records, silver_repos
-- Days on which a repository's language differs from that of its closest earlier day.
SELECT repo_id, batch_date, previous_date, full_name, old_language, new_language
FROM (
  SELECT repo_id, batch_date, lag(batch_date) OVER w AS previous_date, full_name,
         lag(language) OVER w AS old_language, language AS new_language
  FROM silver_repos
  WINDOW w AS (PARTITION BY repo_id ORDER BY batch_date)
)
WHERE old_language <> new_language
