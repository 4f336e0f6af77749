-- The ten raw authors, as written, with the most downloads.
SELECT author, count(*) AS model_count, CAST(sum(d) AS BIGINT) AS total_downloads, CAST(sum(l) AS BIGINT) AS total_likes
FROM (SELECT author, CASE WHEN regexp_full_match(trim(downloads), '[+-]?[0-9]+') THEN TRY_CAST(trim(downloads) AS BIGINT) END AS d,
             CASE WHEN regexp_full_match(trim(likes), '[+-]?[0-9]+') THEN TRY_CAST(trim(likes) AS BIGINT) END AS l
      FROM model_records)
GROUP BY author ORDER BY total_downloads DESC NULLS LAST, author ASC NULLS FIRST LIMIT 10
