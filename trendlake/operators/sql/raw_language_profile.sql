-- The ten most common raw languages as written, with truncated mean and maximum stars.
SELECT language, count(*) AS repo_count, CAST(trunc(avg(s)) AS BIGINT) AS avg_stars, max(s) AS max_stars
FROM (SELECT language, CASE WHEN regexp_full_match(trim(stars), '[+-]?[0-9]+') THEN TRY_CAST(trim(stars) AS BIGINT) END AS s
      FROM repo_records WHERE language IS NOT NULL)
GROUP BY language
ORDER BY repo_count DESC, language ASC
LIMIT 10
