-- requires: cross_disciplinary
-- The most common category combinations (default limit 15).
SELECT category_combo, paper_count, avg_authors, combo_rank
FROM cross_disciplinary ORDER BY combo_rank ASC, category_combo ASC LIMIT 15
