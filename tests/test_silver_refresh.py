"""A Silver refresh writes its table partitioned by date, plus its NULL profile and retention."""

from __future__ import annotations

import os

from trendlake.plans import runs
from trendlake.sources import records as rec
from trendlake.sources import storage

RUN_TS = "2027-01-01T00:00:00"


def test_refresh_writes_table_and_reports(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    written = runs.silver_refresh_models(spark, tables, RUN_TS, scratch_dir)
    raw = rec.read_model_records(spark, tables).count()
    assert 0 < written.count() <= raw
    assert any(name.startswith("batch_date=") for name in os.listdir(storage.silver_path(scratch_dir, "huggingface")))
    profile = spark.read.parquet(storage.layer_path(scratch_dir, "reports", "huggingface_null_profile"))
    assert profile.count() == len(rec.read_model_records(spark, tables).columns)
    retention = spark.read.parquet(storage.layer_path(scratch_dir, "reports", "huggingface_retention")).first()
    assert retention.raw_count == raw and retention.silver_count == written.count()
    # A rerun gives the same table (the first result is collected before it is replaced).
    first = sorted(repr(tuple(r)) for r in written.collect())
    again = runs.silver_refresh_models(spark, tables, RUN_TS, scratch_dir)
    assert sorted(repr(tuple(r)) for r in again.collect()) == first
