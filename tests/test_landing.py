"""Landing pages as envelopes: empty days write nothing, a rerun replaces the day's files.

The pages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from trendlake.plans import pipeline
from trendlake.sources import raw_files as rawf

DAY = dt.date(2024, 1, 15)
FETCHED = dt.datetime(2024, 1, 15, 6, 0)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(s, DAY, seq, label, page, FETCHED, body) for s, seq, label, page, body in rows],
        "source string, batch_date date, request_seq int, request_label string, page int, fetched_at timestamp, body string",
    )


def test_no_records_writes_nothing(spark, scratch_dir):
    pages = _pages(spark, [("github", 0, "llm", 1, '{"items": []}'), ("arxiv", 0, "cs.AI", 1, "[")])
    raw_root = os.path.join(scratch_dir, "raw")
    report = pipeline.land_payloads(spark, pages, raw_root, "2024-01-15T06:00:00").collect()
    assert report == []
    assert not os.path.exists(os.path.join(raw_root, "github"))


def test_rerun_replaces_the_day(spark, scratch_dir):
    raw_root = os.path.join(scratch_dir, "raw")
    first = _pages(spark, [("huggingface", 0, "translation", 1, json.dumps([{"modelId": f"o/m{i}"} for i in range(5)]))])
    pipeline.land_payloads(spark, first, raw_root, "2024-01-15T06:00:00", max_records=2).collect()
    names = sorted(n for n in os.listdir(os.path.join(raw_root, "huggingface")) if not n.startswith("."))
    assert names[0] == "huggingface_2024-01-15.json" and len(names) == 3
    second = _pages(spark, [("huggingface", 0, "translation", 1, json.dumps([{"modelId": "o/only"}]))])
    report = pipeline.land_payloads(spark, second, raw_root, "2024-01-16T06:00:00", max_records=2).collect()
    assert [(r.record_count, r.file_count) for r in report] == [(1, 1)]
    now = [n for n in os.listdir(os.path.join(raw_root, "huggingface")) if not n.startswith(".")]
    assert now == ["huggingface_2024-01-15.json"]
    scanned = rawf.raw_scan(rawf.read_raw_folder(spark, raw_root)).collect()
    assert [(r.record_id, r.record_count, r.ingested_at) for r in scanned] == [("o/only", 1, "2024-01-16T06:00:00")]
    # The replaced envelopes are kept aside, not deleted.
    assert os.path.isdir(os.path.join(raw_root, "_superseded"))


def test_missing_raw_folder_reads_as_empty(spark, scratch_dir):
    files = rawf.read_raw_folder(spark, os.path.join(scratch_dir, "nothing-landed"))
    assert files.count() == 0 and files.columns == ["path", "source", "body"]
