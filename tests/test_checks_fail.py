"""A scheduled check run fails the job when a check fails, after reporting every check."""

from __future__ import annotations

import os

import pytest

from trendlake.operators.quality import CheckFailed
from trendlake.plans import runs


def test_stale_kpis_fail_the_job(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    report = runs.health_check(spark, tables, as_of="2027-01-10").collect()
    assert len(report) == 5 and not {r.check_name: r.passed for r in report}["freshness"]
    with pytest.raises(CheckFailed):
        runs.check_freshness(spark, tables, as_of="2027-01-10", fail=True)
    fresh = runs.check_freshness(spark, tables, as_of="2027-01-01", fail=True).first()
    assert fresh.passed and fresh.days_old <= 2


def test_failed_gate_stops_the_run(spark, data_root):
    with pytest.raises(CheckFailed):
        runs.raw_gate(spark, os.path.join(data_root, "sf0.01"), "2026-07-01", fail=True)
