"""Silver tables equal the Silver definitions written in SQL, and dimensions equal a
brute-force pick of each entity's newest row."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows
from trendlake.operators import serving, silver
from trendlake.operators.sql import _text
from trendlake.sources import records as rec

RUN_TS = "2027-01-01T00:00:00"

REPO_COLS = ["repo_id", "name", "full_name", "description", "stars", "forks", "watchers", "open_issues", "language",
             "topics", "owner_login", "owner_type", "created_at", "updated_at", "is_fork", "license", "size_kb",
             "topics_count", "batch_date", "is_high_quality"]
MODEL_COLS = ["model_id", "author", "model_name", "pipeline_tag", "downloads", "likes", "library_name", "tags_count",
              "batch_date", "is_high_quality"]
# The SQL keeps each paper's category list as landed; its Spark form is deduplicated in order.
PAPER_COLS = ["paper_id", "title", "primary_category", "author_count", "authors", "is_cross_disciplinary",
              "pub_year", "updated_ts", "batch_date", "is_high_quality"]


def _sql(fragment: str, cols: list[str]) -> str:
    # Timestamps of the SQL definitions are instants; compare them as UTC wall-clock times.
    shown = [f"CAST(timezone('UTC', {c}) AS TIMESTAMP) AS {c}" if c in ("created_at", "updated_at", "updated_ts") else c for c in cols]
    return f"WITH {_text(fragment).strip()}\nSELECT {', '.join(shown)} FROM {fragment}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table,build,fragment,cols",
    [
        ("repo_records", silver.silver_repos, "silver_repos", REPO_COLS),
        ("model_records", silver.silver_models, "silver_models", MODEL_COLS),
        ("paper_records", silver.silver_papers, "silver_papers", PAPER_COLS),
    ],
)
def test_silver_matches_sql(spark, data_root, folder, table, build, fragment, cols):
    tables_dir = os.path.join(data_root, folder)
    built = build(rec.read_records(spark, tables_dir, table), RUN_TS)
    assert_same_rows(built.select(*cols), _sql(fragment, cols), tables_dir)


def test_dimensions_hold_the_newest_row(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    repos = silver.silver_repos(rec.read_repo_records(spark, tables_dir), RUN_TS)
    dim = {r.repo_id: r for r in serving.dim_repositories(repos, RUN_TS).collect()}
    newest = {}
    for r in repos.select("repo_id", "batch_date", "full_name", "owner_login", "topics_count").collect():
        if r.repo_id not in newest or r.batch_date > newest[r.repo_id].batch_date:
            newest[r.repo_id] = r
    assert set(dim) == set(newest)
    for key, r in newest.items():
        assert (dim[key].full_name, dim[key].owner, dim[key].topics_count) == (r.full_name, r.owner_login, r.topics_count)
    models = silver.silver_models(rec.read_model_records(spark, tables_dir), RUN_TS)
    dm = serving.dim_models(models, RUN_TS)
    assert dm.count() == dm.select("model_id").distinct().count() == models.select("model_id").distinct().count()
