-- requires: prolific_authors
-- The best-ranked paper authors for the dashboard (default limit 15).
SELECT author, paper_count, category_breadth, categories_str, author_rank
FROM prolific_authors ORDER BY author_rank ASC, author ASC LIMIT 15
