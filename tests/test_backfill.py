"""Missing days are filled from stored pages, once. All pages are made up."""

from __future__ import annotations

import json

from trendlake.plans import pipeline
from trendlake.sources import raw_files, storage

RUN_TS = "2027-01-01T00:00:00"
DAYS = ("2026-07-01", "2026-07-02")


def test_gaps_are_filled_or_set_aside(spark, scratch_dir):
    schema = "source string, batch_date string, request_seq int, request_label string, page int, body string"

    def repos(n, **more):
        return json.dumps({"items": [{"id": i, "name": "n", "full_name": f"o/r{i}", "stargazers_count": 5, "language": "C", **more} for i in range(n)]})

    models = json.dumps([{"id": f"a/m{i}", "downloads": 200 + i} for i in range(60)])
    papers = json.dumps([{"entry_id": f"p{i}", "title": "A title of a paper", "authors": [{"name": "Ann"}], "published": "2026-07-01T00:00:00Z"} for i in range(60)])
    first = [("github", DAYS[0], 1, "x", 1, repos(60)), ("github", DAYS[1], 1, "x", 1, repos(9)), ("huggingface", DAYS[1], 1, "x", 1, models)]
    pages = [spark.createDataFrame(rows, schema).selectExpr("* except (batch_date)", "to_date(batch_date) as batch_date") for rows in (first, [("arxiv", DAYS[1], 1, "x", 1, papers)])]
    envelope = {"source": "arxiv", "batch_date": DAYS[0], "record_count": 0, "ingested_at": RUN_TS, "records": []}
    files = spark.createDataFrame([(f"arxiv/arxiv_{DAYS[0]}.json", "arxiv", json.dumps(envelope))], "path string, source string, body string")

    def run():
        found = pipeline.backfill_missing_days(spark, files, pages, scratch_dir, *DAYS, RUN_TS).collect()
        return {(r.source, str(r.batch_date)): (r.record_count, r.status) for r in found}

    filled = {("github", DAYS[0]): (60, "filled"), ("huggingface", DAYS[1]): (60, "filled"), ("arxiv", DAYS[1]): (60, "filled")}
    left = {("github", DAYS[1]): (9, "rejected"), ("huggingface", DAYS[0]): (0, "no_records")}
    assert run() == filled | left
    raw = {r.path: r.body for r in raw_files.read_raw_folder(spark, storage.raw_root(scratch_dir)).collect()}
    assert set(raw) == {f"{source}/{source}_{day}.json" for source, day in filled}
    aside = raw_files.read_raw_folder(spark, storage.layer_path(scratch_dir, "rejected")).collect()
    assert [r.path for r in aside] == [f"github/github_{DAYS[1]}.json"]
    assert pipeline.read_silver_table(spark, scratch_dir, "github").count() == 60
    assert run() == left
    assert {r.path: r.body for r in raw_files.read_raw_folder(spark, storage.raw_root(scratch_dir)).collect()} == raw
