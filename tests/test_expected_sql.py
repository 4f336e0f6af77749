"""Every report with expected-result SQL returns what the SQL states, on regular and odd tables.

Jobs that write whole tables before they report are compared on the odd tables only; the
refresh tests cover them on the regular ones.
"""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows
from trendlake.operators.sql import expected_names, expected_sql
from trendlake.plans import runs

WRITING_JOBS = {
    "gold_refresh",
    "serving_load",
    "silver_refresh_all",
    "silver_day_replace",
    "land_payloads",
    "stream_land_payloads",
    "rebuild_from_raw",
    "gold_refresh_for_date",
}

CASES = [
    (name, folder)
    for name in expected_names()
    for folder in (("odd",) if name in WRITING_JOBS else ("sf0.01", "odd"))
]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_expected_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    job = getattr(runs, name)
    assert_same_rows(job(spark, tables_dir), expected_sql(name), tables_dir)
