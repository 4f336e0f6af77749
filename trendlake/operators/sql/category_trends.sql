-- requires: silver_papers
-- Per (primary_category, batch_date) of high-quality papers: counts, author statistics and
-- cross-disciplinary share, one dense rank by count across all rows, and a readable label.
SELECT primary_category, paper_count,
       ((200 * authors + paper_count) // (2 * paper_count)) / 100.0 AS avg_authors_per_paper,
       max_authors, cross_disciplinary_count,
       ((2000 * cross_disciplinary_count + paper_count) // (2 * paper_count)) / 10.0 AS cross_disciplinary_pct,
       CAST(dense_rank() OVER (ORDER BY paper_count DESC) AS INTEGER) AS activity_rank,
       batch_date,
       CASE primary_category WHEN 'CS.AI' THEN 'Artificial Intelligence' WHEN 'CS.LG' THEN 'Machine Learning'
         WHEN 'CS.CL' THEN 'Computation & Language (NLP)' WHEN 'CS.CV' THEN 'Computer Vision'
         ELSE primary_category END AS category_label
FROM (
  SELECT primary_category, batch_date, count(*) AS paper_count, CAST(sum(author_count) AS BIGINT) AS authors,
         max(author_count) AS max_authors, count(*) FILTER (WHERE is_cross_disciplinary) AS cross_disciplinary_count
  FROM silver_papers WHERE is_high_quality GROUP BY primary_category, batch_date
)
