"""Parsers agree with plain-Python statements of their rules on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.functions import parse_bool, parse_long, strip_title_markup

TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,21}[ ]?\Z"),
    st.text(alphabet="0123456789 +-.ekTFtfrueyYnNoOsSaAlL", max_size=8),
)
TITLES = st.one_of(st.none(), st.text(alphabet="ab \\{}$xyzT", max_size=24))


def _long(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def _bool(s):
    if s is None:
        return None
    t = s.strip(" ").lower()
    return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None


def _title(s):
    if s is None:
        return None
    s = re.sub(r"\\[A-Za-z]+\{([^}]*)\}", r"\1", s)
    s = re.sub(r"\$[^$]*\$", "", s)
    return s.strip(" ")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_long_and_bool_parsers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_long(F.col("s")).alias("n"), parse_bool(F.col("s")).alias("b")).collect()
    assert [r.n for r in got] == [_long(v) for v in values]
    assert [r.b for r in got] == [_bool(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TITLES, min_size=1, max_size=60))
def test_title_markup(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_title_markup(F.col("s"))).collect()]
    assert got == [_title(v) for v in values]
