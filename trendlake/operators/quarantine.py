"""What the Silver tables lose: records without their key, and values that can't be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parse_bool, parse_instant, parse_long

#: Columns without which a record does not reach Silver.
KEYS = {"github": ["repo_id", "full_name"], "huggingface": ["model_id"], "arxiv": ["paper_id", "title"]}
#: How Silver reads the columns that are text in the records.
PARSED = {
    "github": {
        **dict.fromkeys(("stars", "forks", "watchers", "open_issues", "size_kb"), parse_long),
        "is_fork": parse_bool,
        **dict.fromkeys(("created_at", "updated_at"), parse_instant),
    },
    "huggingface": {
        **dict.fromkeys(("downloads", "likes"), parse_long),
        "private": parse_bool,
        **dict.fromkeys(("created_at", "last_modified"), parse_instant),
    },
    "arxiv": dict.fromkeys(("published", "updated"), parse_instant),
}


def _dropped(source: str) -> Column:
    return reduce(Column.__or__, [F.col(c).isNull() for c in KEYS[source]])


def lost_values(records: DataFrame, source: str) -> DataFrame:
    """Every missing key and unreadable value of one source's records, copies of a record counted once."""

    def problem(column: str, kind: str, value: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("problem"), value.alias("raw_value"))

    missing = [F.when(F.col(c).isNull(), problem(c, "missing_key", F.lit(None).cast("string"))) for c in KEYS[source]]
    unread = [F.when(F.col(c).isNotNull() & parse(c).isNull(), problem(c, "bad_value", F.col(c))) for c, parse in PARSED[source].items()]
    found = records.select("file_name", "seq", _dropped(source).alias("record_dropped"), F.explode(F.array_compact(F.array(*missing, *unread))).alias("p"))
    listed = found.select(F.lit(source).alias("source"), "file_name", "seq", "p.column_name", "p.problem", "p.raw_value", "record_dropped")
    return listed.dropDuplicates(["file_name", "seq", "column_name"])


def dropped_records(records: DataFrame, source: str) -> DataFrame:
    """The records of one source that Silver drops, whole and once each."""
    return records.where(_dropped(source)).dropDuplicates(["file_name", "seq"])
