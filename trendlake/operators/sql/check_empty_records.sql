-- requires: silver_envelopes
-- Per readable source and date: records whose values are all null, false, 0, "", [] or {}.
WITH flagged AS (
  SELECT source, batch_date,
         json_type(rec) = 'OBJECT' AND (
           SELECT count(*) FROM json_each(rec) v
           WHERE NOT (v.type = 'NULL' OR v.value::VARCHAR IN ('false', '""', '[]', '{}')
                      OR (v.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(v.value::VARCHAR AS DOUBLE) = 0))
         ) = 0 AS is_empty
  FROM env_records
), per_set AS (
  SELECT source, batch_date, count(*) FILTER (WHERE is_empty) AS empty_records FROM flagged GROUP BY source, batch_date
)
SELECT g.source, g.batch_date, CAST(coalesce(p.empty_records, 0) AS BIGINT) AS empty_records, coalesce(p.empty_records, 0) > 0 AS warning
FROM set_grid g JOIN readable_sets r ON g.source = r.source AND g.batch_date = r.batch_date
LEFT JOIN per_set p ON p.source = g.source AND p.batch_date = g.batch_date
WHERE r.all_readable
