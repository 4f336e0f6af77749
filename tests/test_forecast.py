"""Download forecasts: made-up histories with known trends, and accuracy on days that were held back."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.records import model_records
from trendlake.functions import parse_date, parse_long
from trendlake.operators.forecast import download_forecast
from trendlake.sources.records import read_model_records


def test_trends_outliers_and_short_histories(spark):
    rows = []
    for i in range(0, 20, 2):
        day = {"batch_date": f"2026-07-{i + 1:02d}"}
        rows += [{"model_id": "a/up", "downloads": str(1000 + 10 * i if i != 12 else 99999), **day}, {"model_id": "a/up", "downloads": "5", **day}]
        rows += [{"model_id": "a/down", "downloads": f" {90 - 5 * i if i < 18 else 0} ", **day}, {"model_id": "a/flat", "downloads": "7", **day}]
    rows += [{"model_id": "a/up", "downloads": "n/a", "batch_date": "2026-07-20"}, {"model_id": "a/up", "downloads": "1", "batch_date": "2026-07-21"}]
    rows += [{"model_id": "b/once", "downloads": "50", "batch_date": "2026-07-03"}, {"model_id": "b/none", "downloads": None, "batch_date": "2026-07-03"}, {"model_id": None, "downloads": "4"}]
    found = download_forecast(model_records(spark, rows + rows[:5]), "2026-07-20").collect()
    by_model = {}
    for r in found:
        by_model.setdefault(r.model_id, {})[r.forecast_date] = r
    assert {m: len(days) for m, days in by_model.items()} == {"a/up": 30, "a/down": 30, "a/flat": 30, "b/once": 30}
    first, last = datetime.date(2026, 7, 21), datetime.date(2026, 8, 19)
    up = by_model["a/up"]
    assert (min(up), max(up), str(up[first].last_date), up[first].last_downloads) == (first, last, "2026-07-19", 1180)
    assert (up[first].forecast_downloads, up[last].forecast_downloads) == (pytest.approx(1200), pytest.approx(1490))
    assert by_model["a/down"][last].forecast_downloads == 0
    assert by_model["a/flat"][last].forecast_downloads == pytest.approx(7)
    assert by_model["b/once"][last].last_downloads == 50
    assert download_forecast(model_records(spark, [])).count() == 0


def test_half_the_error_of_the_last_value(spark, data_root):
    records = read_model_records(spark, f"{data_root}/sf0.01")
    newest = records.agg(F.max(parse_date("batch_date"))).first()[0]
    real = records.groupBy("model_id", parse_date("batch_date").alias("forecast_date")).agg(F.max(parse_long("downloads")).alias("real"))
    both = download_forecast(records, newest - datetime.timedelta(30)).join(real.where("real IS NOT NULL"), ["model_id", "forecast_date"])
    errors = both.agg(F.sum(F.abs(F.col("forecast_downloads") - F.col("real"))), F.sum(F.abs(F.col("last_downloads") - F.col("real")))).first()
    assert errors[0] <= 0.5 * errors[1]
