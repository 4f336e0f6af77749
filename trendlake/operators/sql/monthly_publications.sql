-- Raw paper rows per UTC publication year, month and primary category as written.
SELECT CAST(year(ts) AS INTEGER) AS pub_year, CAST(month(ts) AS INTEGER) AS pub_month, primary_category, count(*) AS paper_count
FROM (SELECT primary_category,
             CASE WHEN regexp_full_match(trim(published), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                  THEN TRY_CAST(trim(published) AS TIMESTAMPTZ) END AS ts
      FROM paper_records)
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
