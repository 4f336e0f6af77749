-- requires: silver_papers
-- The 50 paper authors with the most high-quality papers (at least two) and their categories.
SELECT author, paper_count, category_breadth, CAST(dense_rank() OVER (ORDER BY paper_count DESC) AS INTEGER) AS author_rank,
       categories_published_in, array_to_string(categories_published_in, ', ') AS categories_str
FROM (
  SELECT author, count(*) AS paper_count, count(DISTINCT primary_category) AS category_breadth,
         list_sort(list_distinct(list(primary_category))) AS categories_published_in
  FROM (SELECT unnest(authors) AS author, primary_category FROM silver_papers WHERE is_high_quality)
  WHERE author IS NOT NULL
  GROUP BY author
  HAVING count(*) >= 2
)
ORDER BY paper_count DESC, author ASC
LIMIT 50
