-- requires: executive_kpis
-- Newest KPI batch date, its age in days today (UTC) and whether it is at most 2 days old.
SELECT latest, CAST(date_diff('day', latest, current_date) AS INTEGER) AS days_old,
       coalesce(latest IS NOT NULL AND date_diff('day', latest, current_date) <= 2, FALSE) AS passed
FROM (SELECT max(batch_date) AS latest FROM executive_kpis)
