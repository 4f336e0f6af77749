-- requires: all_repo_records, silver_repos
-- Dated versions of each repository's name, owner, language and license.
WITH marked AS (
  SELECT *, lag(batch_date) OVER w IS NULL
            OR (full_name, owner_login, language, license) IS DISTINCT FROM
               (lag(full_name) OVER w, lag(owner_login) OVER w, lag(language) OVER w, lag(license) OVER w) AS starts
  FROM silver_repos
  WINDOW w AS (PARTITION BY repo_id ORDER BY batch_date)
)
SELECT repo_id, CAST(row_number() OVER v AS INTEGER) AS version, full_name, owner_login AS owner, language, license,
       batch_date AS valid_from, lead(batch_date) OVER v AS valid_to, lead(batch_date) OVER v IS NULL AS is_current
FROM marked
WHERE starts
WINDOW v AS (PARTITION BY repo_id ORDER BY batch_date)
