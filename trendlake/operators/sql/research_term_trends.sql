-- requires: silver_papers
-- Share of each month's papers that use a term, against the month before.
WITH papers AS (
  SELECT paper_id, CAST(date_trunc('month', min(published_ts)) AS DATE) AS pub_month,
         coalesce(string_agg(trim(regexp_replace(regexp_replace(title, '\\[A-Za-z]+\{([^}]*)\}', '\1', 'g'), '\$[^$]*\$', '', 'g')), ' '), '')
         || ' ' || coalesce(string_agg(summary, ' '), '') AS words
  FROM cast_papers
  WHERE paper_id IS NOT NULL
  GROUP BY paper_id
  HAVING min(published_ts) IS NOT NULL
),
months AS (SELECT pub_month, count(*) AS n FROM papers GROUP BY pub_month),
used AS (
  SELECT pub_month, term, count(*) AS n
  FROM (SELECT DISTINCT paper_id, pub_month, lower(unnest(regexp_extract_all(words, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM papers)
  WHERE length(term) > 2
  GROUP BY pub_month, term
),
shares AS (
  SELECT u.pub_month, u.term, u.n AS paper_count, u.n / m.n AS share,
         CASE WHEN b.n IS NOT NULL THEN coalesce(p.n, 0) / b.n END AS previous_share
  FROM used u
  JOIN months m ON m.pub_month = u.pub_month
  LEFT JOIN months b ON b.pub_month = u.pub_month - INTERVAL 1 MONTH
  LEFT JOIN used p ON p.term = u.term AND p.pub_month = u.pub_month - INTERVAL 1 MONTH
)
SELECT *, share - previous_share AS share_change FROM shares
