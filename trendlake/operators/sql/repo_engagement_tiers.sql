-- Every raw repo row with stars + 2 * forks and a size tier by stars.
SELECT file_name, seq, repo_id, full_name, s AS stars, f AS forks, s + 2 * f AS engagement_score,
       CASE WHEN s >= 10000 THEN 'large' WHEN s >= 1000 THEN 'medium' ELSE 'small' END AS size_category
FROM (SELECT *, CASE WHEN regexp_full_match(trim(stars), '[+-]?[0-9]+') THEN TRY_CAST(trim(stars) AS BIGINT) END AS s,
                CASE WHEN regexp_full_match(trim(forks), '[+-]?[0-9]+') THEN TRY_CAST(trim(forks) AS BIGINT) END AS f
      FROM repo_records)
