"""Text-to-type parsers, exact rounding and title cleaning on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendlake.functions import (
    parse_bool,
    parse_date,
    parse_instant,
    parse_long,
    round_ratio_half_up,
    strip_title_markup,
    truncated_mean,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_long(spark):
    values = ["5", " 5 ", "+5", "-5", "1.2k", "n/a", "", "1.9", "0005", "99999999999999999999", "1e3", None]
    assert _one_col(spark, values, parse_long) == [5, 5, 5, -5, None, None, None, None, 5, None, None, None]


def test_parse_bool(spark):
    values = ["true", "True", " TRUE ", "t", "yes", "Y", "1", "0", "false", "n", "No", "maybe", "", None]
    expected = [True, True, True, True, True, True, True, False, False, False, False, None, None, None]
    assert _one_col(spark, values, parse_bool) == expected


def test_parse_instant_offsets_and_junk(spark):
    values = ["2024-01-15T23:30:00-02:00", "2024-01-15T23:30:00Z", "2024-01-15T23:30:00", "2024-01-15",
              "2026-07-01T06:00:03.123Z", "yesterday", "N/A", "", "2024", None]
    got = _one_col(spark, values, parse_instant)
    assert got[0] == dt.datetime(2024, 1, 16, 1, 30)
    assert got[1] == got[2] == dt.datetime(2024, 1, 15, 23, 30)
    assert got[3] == dt.datetime(2024, 1, 15)
    assert got[4] == dt.datetime(2026, 7, 1, 6, 0, 3, 123000)
    assert got[5:] == [None] * 5


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-15",), ("2024-01-15T10:00:00",)], "s string")
        got = df.select(F.unix_seconds(parse_instant(F.col("s")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [1705276800, 1705312800]


def test_parse_date(spark):
    assert _one_col(spark, ["2026-07-01", "2026-13-01", "junk", None], parse_date) == [dt.date(2026, 7, 1), None, None, None]


def test_round_half_up_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 8), (2, 3), (0, 5), (7, 0), (5, 2)], "p long, q long")
    got = df.select(
        round_ratio_half_up(F.col("p"), F.col("q"), 2).alias("r2"),
        round_ratio_half_up(F.col("p"), F.col("q"), 1, scale=100).alias("pct"),
        truncated_mean(F.col("p"), F.col("q")).alias("t"),
    ).collect()
    assert [r.r2 for r in got] == [1.01, 0.13, 0.67, 0.0, None, 2.5]
    assert [r.pct for r in got] == [100.5, 12.5, 66.7, 0.0, None, 250.0]
    assert [r.t for r in got] == [1, 0, 0, 0, None, 2]


def test_strip_title_markup(spark):
    values = ["\\textbf{Fast} $O(n)$ sort", "\\a{\\b{x}}", "  A $1 and $2 cost  ", "Plain", None]
    assert _one_col(spark, values, strip_title_markup) == ["Fast  sort", "\\b{x}", "A 2 cost", "Plain", None]
