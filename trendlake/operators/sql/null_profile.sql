-- NULL count and share of every column of the three record tables.
SELECT table_name, column_name, null_count, total_rows,
       CASE WHEN total_rows > 0 THEN ((200 * 100 * null_count + total_rows) // (2 * total_rows)) / 100.0 END AS null_pct
FROM (
  SELECT table_name, column_name, count(*) FILTER (WHERE value IS NULL) AS null_count, count(*) AS total_rows
  FROM (
    SELECT 'repo_records' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM repo_records) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'model_records', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_records) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'paper_records', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM paper_records) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  )
  GROUP BY table_name, column_name
)
