"""Envelope scanning and raw checks on hand-made envelope files (made up for the tests)."""

from __future__ import annotations

import json

from trendlake.operators import quality
from trendlake.sources.raw_files import raw_scan

DAY = "2024-01-15"


def _env(source, records, count=None):
    return json.dumps({"source": source, "batch_date": DAY, "record_count": len(records) if count is None else count,
                       "ingested_at": "2024-01-15T06:00:00", "records": records}, indent=2)


def _repos(n):
    return [{"repo_id": i, "name": f"r{i}", "stars": 10 * i} for i in range(n)]


def _models(n):
    return [{"model_id": f"a/m{i}", "author": "a", "downloads": 100 * i} for i in range(n)]


def _papers(n):
    return [{"paper_id": f"p{i}", "title": "t", "published": DAY} for i in range(n)]


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, source string, body string")


def test_gate_passes_with_enough_records(spark):
    files = _files(spark, [
        (f"github/github_{DAY}.json", "github", _env("github", _repos(50))),
        (f"huggingface/huggingface_{DAY}.part-000-02.json", "huggingface", _env("huggingface", _models(30))),
        (f"huggingface/huggingface_{DAY}.part-001-02.json", "huggingface", _env("huggingface", _models(30))),
        (f"arxiv/arxiv_{DAY}.json", "arxiv", _env("arxiv", _papers(60))),
    ])
    gate = {r.source: r for r in quality.raw_gate(spark, files, DAY).collect()}
    assert all(r.passed for r in gate.values())
    mins = {r.source: r.n_records for r in quality.check_min_records(spark, files, DAY, DAY).collect()}
    assert mins == {"github": 50, "huggingface": 60, "arxiv": 60}


def test_gate_failures_are_reported_per_source(spark):
    missing_stars = _repos(50)
    del missing_stars[0]["stars"]
    files = _files(spark, [
        (f"github/github_{DAY}.json", "github", _env("github", missing_stars)),
        (f"huggingface/huggingface_{DAY}.json", "huggingface", _env("huggingface", _models(49))),
        (f"arxiv/arxiv_{DAY}.json", "arxiv", '{"source": "arxiv", "records": [ {"paper_id": '),
    ])
    gate = {r.source: r for r in quality.raw_gate(spark, files, DAY).collect()}
    assert gate["github"].enough_records and not gate["github"].keys_present and not gate["github"].passed
    assert gate["huggingface"].readable and not gate["huggingface"].enough_records
    assert gate["arxiv"].file_found and not gate["arxiv"].readable and gate["arxiv"].empty_records is None
    keys = quality.check_required_keys(spark, files, DAY, DAY).where("source = 'github'").first()
    assert keys.missing_keys == ["stars"] and keys.records_missing == 1


def test_null_valued_key_counts_as_present(spark):
    recs = _repos(50)
    recs[0]["stars"] = None
    files = _files(spark, [(f"github/github_{DAY}.json", "github", _env("github", recs))])
    row = quality.check_required_keys(spark, files, DAY, DAY).first()
    assert row.passed and row.missing_keys == [] and row.records_missing == 0


def test_empty_records(spark):
    recs = [{}, {"a": 0, "b": "", "c": [], "d": {}, "e": None, "f": False, "g": 0.0}, {"a": "0"}, {"a": " "}, {"x": {"y": None}}]
    files = _files(spark, [(f"github/github_{DAY}.json", "github", _env("github", recs))])
    row = quality.check_empty_records(spark, files, DAY, DAY).first()
    assert row.empty_records == 2 and row.warning


def test_readable_range_and_scan(spark):
    files = _files(spark, [
        (f"github/github_{DAY}.json", "github", _env("github", _repos(3) + _repos(1), count=99)),
        ("github/github_2024-01-16.json", "github", "not json"),
        ("notes/readme.txt", "notes", "hello"),
    ])
    readable = {str(r.batch_date): r for r in quality.check_raw_readable(spark, files, DAY, "2024-01-17").where("source = 'github'").collect()}
    assert readable[DAY].passed and not readable["2024-01-16"].readable and readable["2024-01-16"].file_found
    assert not readable["2024-01-17"].file_found
    scanned = raw_scan(files).orderBy("seq").collect()
    assert [r.record_id for r in scanned] == ["0", "1", "2", "0"]
    assert {r.record_count for r in scanned} == {99} and [r.seq for r in scanned] == [0, 1, 2, 3]
