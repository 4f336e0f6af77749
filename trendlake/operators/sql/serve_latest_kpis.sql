-- requires: executive_kpis
-- The headline KPI row with the newest batch date.
SELECT * FROM executive_kpis ORDER BY batch_date DESC LIMIT 1
