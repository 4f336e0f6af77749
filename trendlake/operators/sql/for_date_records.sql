-- The record tables as of one batch date, the newest date of the repo records: that day's repos
-- and models, and the papers landed on or before it. The names shadow the landed tables, so the
-- Silver definitions that follow build the Silver tables of that day.
as_of_day AS (SELECT max(TRY_CAST(batch_date AS DATE)) AS d FROM main.repo_records),
repo_records AS (SELECT * FROM main.repo_records WHERE TRY_CAST(batch_date AS DATE) = (SELECT d FROM as_of_day)),
model_records AS (SELECT * FROM main.model_records WHERE TRY_CAST(batch_date AS DATE) = (SELECT d FROM as_of_day)),
paper_records AS (SELECT * FROM main.paper_records WHERE TRY_CAST(batch_date AS DATE) <= (SELECT d FROM as_of_day))
