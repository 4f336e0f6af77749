"""Builders of small record tables for tests. All names and values are made up for the tests."""

from __future__ import annotations

from trendlake.sources.records import MODEL_RECORDS, PAPER_RECORDS, REPO_RECORDS


def _fields(ddl: str) -> list[str]:
    return [item.split(" ", 1)[0] for item in ddl.split(", ")]


def _rows(ddl: str, rows: list[dict], defaults: dict) -> list[tuple]:
    names = _fields(ddl)
    out = []
    for i, r in enumerate(rows):
        full = {"file_name": "x/x_2026-07-01.json", "batch_date": "2026-07-01", "ingested_at": "2026-07-01T06:00:00",
                "record_count": len(rows), "seq": i, **defaults, **r}
        out.append(tuple(full.get(n) for n in names))
    return out


def repo_records(spark, rows: list[dict]):
    defaults = {"repo_id": 1, "name": "r", "full_name": "org/r", "stars": "10", "forks": "1", "language": "Python",
                "topics": ["nlp"], "owner_login": "org", "owner_type": "Organization", "is_fork": "false",
                "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z", "license": "MIT"}
    return spark.createDataFrame(_rows(REPO_RECORDS, rows, defaults), REPO_RECORDS)


def model_records(spark, rows: list[dict]):
    defaults = {"model_id": "org/m", "author": "org", "model_name": "m", "pipeline_tag": "text-generation",
                "downloads": "500", "likes": "3", "tags": ["a"], "library_name": "lib", "private": "false",
                "gated": "false", "created_at": "2024-01-01T00:00:00.000Z", "last_modified": "2024-01-02T00:00:00.000Z"}
    return spark.createDataFrame(_rows(MODEL_RECORDS, rows, defaults), MODEL_RECORDS)


def paper_records(spark, rows: list[dict]):
    defaults = {"paper_id": "p1", "title": "A long enough title", "summary": "s", "authors": ["Ann One"],
                "primary_category": "cs.AI", "categories": ["cs.AI"], "published": "2024-01-15T10:00:00+00:00",
                "updated": "2024-01-16T10:00:00+00:00", "doi": None}
    return spark.createDataFrame(_rows(PAPER_RECORDS, rows, defaults), PAPER_RECORDS)
