-- requires: silver_papers
-- High-quality multi-category papers per combination of categories, densely ranked.
SELECT category_combo, paper_count, authors // paper_count AS avg_authors,
       CAST(dense_rank() OVER (ORDER BY paper_count DESC) AS INTEGER) AS combo_rank
FROM (
  SELECT array_to_string(list_sort(list_distinct(categories)), ' + ') AS category_combo, count(*) AS paper_count,
         CAST(sum(author_count) AS BIGINT) AS authors
  FROM silver_papers WHERE is_high_quality AND is_cross_disciplinary GROUP BY 1
)
