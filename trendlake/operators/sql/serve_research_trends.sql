-- requires: category_trends
-- All research category rows, ranked by activity.
SELECT primary_category, category_label, paper_count, avg_authors_per_paper, cross_disciplinary_pct, activity_rank
FROM category_trends ORDER BY activity_rank ASC, primary_category ASC, batch_date DESC
