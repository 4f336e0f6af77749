"""KPIs by day equal the headline KPIs computed from each day's own inputs (brute force)."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from trendlake.operators import gold, history, silver
from trendlake.sources import records as rec


def test_kpis_by_day_matches_per_day_rebuild(spark, data_root):
    tables = os.path.join(data_root, "odd")
    repos = silver.silver_repos(rec.read_repo_records(spark, tables))
    models = silver.silver_models(rec.read_model_records(spark, tables))
    paper_records = rec.read_paper_records(spark, tables)
    by_day = {r.batch_date: r for r in history.kpis_by_day(repos, models, paper_records).collect()}
    days = sorted(by_day)
    # A spread of dates, checked one by one against a full rebuild of that day's inputs.
    picked = days[:: max(1, len(days) // 8)] + [days[-1]]
    for d in picked:
        expected = gold.executive_kpis(
            repos.where(F.col("batch_date") == F.lit(d)),
            models.where(F.col("batch_date") == F.lit(d)),
            silver.papers_as_of(paper_records, d),
            batch_date=d,
        ).first().asDict()
        got = by_day[d].asDict()
        for key, value in expected.items():
            if isinstance(value, float):
                assert math.isclose(got[key], value, rel_tol=1e-12), (d, key)
            else:
                assert got[key] == value, (d, key, got[key], value)
