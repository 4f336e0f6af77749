"""Streams end equal to the batch refresh, whatever the arrival order, and resume after a stop."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from tests.records import model_records, paper_records, repo_records
from trendlake.operators import silver
from trendlake.plans import runs
from trendlake.sources import records as rec
from trendlake.streaming import silver_stream


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _same(a, b, drop=("silver_ingested_at",)):
    cols = [c for c in a.columns if c not in drop]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_repo_stream_late_and_weaker_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    chunks = [
        [{"repo_id": 1, "stars": "50", "batch_date": "2026-07-02", "ingested_at": "2026-07-02T06:00:00"},
         {"repo_id": 2, "stars": "5", "batch_date": "2026-07-02", "ingested_at": "2026-07-02T06:00:00"}],
        # A late envelope for an earlier day, and a weaker sighting of repo 1.
        [{"repo_id": 1, "stars": "7", "batch_date": "2026-07-01", "ingested_at": "2026-07-05T06:00:00"},
         {"repo_id": 1, "stars": "40", "batch_date": "2026-07-02", "ingested_at": "2026-07-05T06:00:00"}],
        [{"repo_id": 2, "stars": "9", "batch_date": "2026-07-02", "ingested_at": "2026-07-06T06:00:00"},
         {"repo_id": 2, "stars": "9", "batch_date": "2026-07-02", "ingested_at": "2026-07-06T06:00:00"}],
    ]
    root = os.path.join(scratch_dir, "wh")
    all_rows = []
    # First two files arrive, the stream runs and stops; then the last one arrives and it resumes.
    for i, chunk in enumerate(chunks):
        all_rows += chunk
        _land(repo_records(spark, chunk), landing, f"part{i}")
        if i in (1, 2):
            out = silver_stream.run_to_end(spark, "github", landing, root, files_per_trigger=1)
    expected = silver.silver_repos(repo_records(spark, all_rows))
    assert out.count() == 3
    assert _same(out, expected)


def test_paper_upsert_moves_between_dates(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "wh")
    v_new = {"paper_id": "p1", "title": "Newest version title", "updated": "2024-03-01T00:00:00+00:00", "batch_date": "2026-07-01"}
    v_old = {"paper_id": "p1", "title": "Older version title", "updated": "2024-01-01T00:00:00+00:00", "batch_date": "2026-07-09"}
    v_none = {"paper_id": "p1", "title": "No update time here", "updated": None, "batch_date": "2026-07-10"}
    other = {"paper_id": "p2", "batch_date": "2026-07-02"}
    for i, chunk in enumerate([[v_old, other], [v_new], [v_none]]):
        _land(paper_records(spark, chunk), landing, f"part{i}")
    out = silver_stream.run_to_end(spark, "arxiv", landing, root, files_per_trigger=1)
    expected = silver.silver_papers(paper_records(spark, [v_old, other, v_new, v_none]))
    assert out.count() == 2
    assert _same(out, expected)
    assert out.where("paper_id = 'p1'").first().title == "Newest version title"


@pytest.mark.parametrize(
    "query, table, records, key",
    [
        (runs.stream_paper_upsert, "paper_records", paper_records, {"paper_id": ["p1", "p2", "p3"]}),
        (runs.stream_silver_models, "model_records", model_records, {"model_id": ["a/x", "a/y", "b/z"]}),
        (runs.stream_silver_repos, "repo_records", repo_records, {"repo_id": [1, 2, 3]}),
    ],
)
def test_tables_of_several_files_are_streamed_whole(spark, scratch_dir, query, table, records, key):
    [(name, values)] = key.items()
    records(spark, [{name: v} for v in values]).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    assert sorted(r[name] for r in query(spark, scratch_dir).collect()) == values


def test_pages_of_several_files_are_landed(spark, scratch_dir):
    pages = [("github", date(2026, 7, d), 1, "q", 1, None, json.dumps({"items": [{"id": d, "name": "made-up"}]})) for d in (1, 2, 3)]
    spark.createDataFrame(pages, rec.API_PAGES).repartition(3).write.parquet(os.path.join(scratch_dir, "api_pages.parquet"))
    found = runs.stream_land_payloads(spark, scratch_dir).collect()
    assert sorted((r.batch_date.day, r.record_count) for r in found) == [(1, 1), (2, 1), (3, 1)]
