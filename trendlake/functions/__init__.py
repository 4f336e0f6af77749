"""Column expressions shared by every job: text-to-type parsers and exact rounding.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from trendlake.functions.parse import (
    parse_bool,
    parse_date,
    parse_instant,
    parse_long,
)
from trendlake.functions.numeric import engagement, int_div, round_ratio_half_up, round_whole_half_up, truncated_mean
from trendlake.functions.text import strip_title_markup, distinct_keep_order

__all__ = [
    "parse_bool",
    "parse_date",
    "parse_instant",
    "parse_long",
    "engagement",
    "round_ratio_half_up",
    "round_whole_half_up",
    "int_div",
    "truncated_mean",
    "strip_title_markup",
    "distinct_keep_order",
]
