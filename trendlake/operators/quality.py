"""Data-quality reports. Each returns a DataFrame; ``raise_if_failed`` turns one into a failure.

Raw checks work per (source, batch date) over the envelope files of that day. The grid of
expected (source, date) pairs is generated with ``sequence`` and joined to the files on the
(source, date) parsed from each path, so a check never loops over days on the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import round_ratio_half_up
from trendlake.sources.raw_files import envelope_set_key, parse_envelopes
from trendlake.sources.storage import SOURCES


class CheckFailed(RuntimeError):
    """Raised when a quality check or a job step reports a failure."""


def raise_if_failed(report: DataFrame, passed_col: str = "passed", what: str = "check") -> DataFrame:
    """Raises ``CheckFailed`` naming the failing rows if any row has ``passed`` false."""
    # The error message names the first 20 failing rows; the report itself keeps every row.
    failing = report.where(~F.coalesce(F.col(passed_col), F.lit(False))).limit(20).collect()
    if failing:
        raise CheckFailed(f"{what} failed: {[r.asDict() for r in failing]}")
    return report


# ---------------------------------------------------------------------------------------------
# Profiles of record tables


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and percentage of every column of each table, in one pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_total").alias("total_rows"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                        for i, c in enumerate(cols)
                    ]
                )
            ),
        )
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "null_count",
        "total_rows",
        round_ratio_half_up(F.col("null_count"), F.col("total_rows"), 2, scale=100).alias("null_pct"),
    )


def retention_summary(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per source: raw rows, Silver rows, dropped rows and kept/dropped percentages."""
    parts = []
    for source, raw, silver in pairs:
        counts = raw.agg(F.count(F.lit(1)).alias("raw_count")).crossJoin(
            silver.agg(F.count(F.lit(1)).alias("silver_count"))
        )
        parts.append(counts.select(F.lit(source).alias("source"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    kept = F.coalesce(round_ratio_half_up(F.col("silver_count"), F.col("raw_count"), 1, scale=100), F.lit(0.0))
    return out.select(
        "source",
        "raw_count",
        "silver_count",
        (F.col("raw_count") - F.col("silver_count")).alias("dropped"),
        kept.alias("kept_pct"),
        (F.lit(100.0) - kept).alias("dropped_pct"),
    )


# ---------------------------------------------------------------------------------------------
# Raw envelope checks

DEFAULT_FROM = "2026-07-01"
DEFAULT_TO = "2026-12-31"
# Minimum records per day for the three known sources; any other source needs 10.
MIN_RECORDS = {"github": 50, "huggingface": 50, "arxiv": 50}
OTHER_MIN_RECORDS = 10
# Keys the first record of a day must carry, per source, in this order.
REQUIRED_KEYS = {
    "github": ["repo_id", "name", "stars"],
    "huggingface": ["model_id", "author", "downloads"],
    "arxiv": ["paper_id", "title", "published"],
}


def _grid(spark: SparkSession, from_date, to_date, sources: Sequence[str] = SOURCES) -> DataFrame:
    days = F.explode(F.sequence(F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")))
    src = spark.createDataFrame([(s,) for s in sources], "source string")
    return src.crossJoin(spark.range(1).select(days.alias("batch_date")))


def _files_by_set(files: DataFrame, from_date, to_date) -> DataFrame:
    """Parsed envelopes of the dates in the range; the others are left out unparsed, by their paths."""
    src, day = envelope_set_key(F.col("path"))
    in_range = files.where(src.isNotNull() & day.between(F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")))
    return parse_envelopes(in_range).select("*", src.alias("_set_source"), day.alias("_set_date"))


def _set_summary(files: DataFrame, from_date, to_date) -> DataFrame:
    """Per (source, date) envelope set: file count, readability and record statistics."""
    per_file = _files_by_set(files, from_date, to_date)
    return per_file.groupBy(F.col("_set_source").alias("source"), F.col("_set_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.bool_and("readable").alias("_all_readable"),
        F.sum(F.coalesce(F.size("record_texts"), F.lit(0))).alias("n_records"),
        # The first record: in the first file by path (code-point order) that has records.
        F.min_by(
            F.element_at("record_texts", 1),
            F.when(F.size("record_texts") > 0, F.col("path")),
        ).alias("_first_record"),
    )


def check_raw_readable(spark: SparkSession, files: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Per source and date of the range: the envelope files exist and all parse as JSON objects."""
    sets = _set_summary(files, from_date, to_date)
    found = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    readable = (found > 0) & F.coalesce(F.col("_all_readable"), F.lit(False))
    return (
        _grid(spark, from_date, to_date)
        .join(sets, ["source", "batch_date"], "left")
        .select(
            "source",
            "batch_date",
            found.alias("file_count"),
            (found > 0).alias("file_found"),
            readable.alias("readable"),
            readable.alias("passed"),
        )
    )


def _min_records(source: Column) -> Column:
    m = F.create_map(*[x for k, v in MIN_RECORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, source), F.lit(OTHER_MIN_RECORDS)).cast("bigint")


def _readable_sets(spark: SparkSession, files: DataFrame, from_date, to_date) -> DataFrame:
    sets = _set_summary(files, from_date, to_date).where(F.col("_all_readable"))
    grid = _grid(spark, from_date, to_date)
    return grid.join(sets, ["source", "batch_date"])


def check_min_records(spark: SparkSession, files: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Per readable (source, date): the records over its files reach the source's minimum."""
    sets = _readable_sets(spark, files, from_date, to_date)
    return sets.select(
        "source",
        "batch_date",
        F.col("n_records").cast("bigint").alias("n_records"),
        _min_records(F.col("source")).alias("min_records"),
        (F.col("n_records") >= _min_records(F.col("source"))).alias("passed"),
    )


def _required(source: Column) -> Column:
    m = F.create_map(*[x for k, v in REQUIRED_KEYS.items() for x in (F.lit(k), F.array(*[F.lit(e) for e in v]))])
    return F.coalesce(F.try_element_at(m, source), F.array().cast("array<string>"))


def _missing_keys(record: Column, required: Column) -> Column:
    """Required keys absent from the record, in the order listed; a key holding null is present."""
    keys = F.json_object_keys(record)
    return F.filter(required, lambda k: ~F.coalesce(F.array_contains(keys, k), F.lit(False)))


def check_required_keys(spark: SparkSession, files: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Per readable (source, date) with records: the first record carries the required keys.

    Also counts the records of the whole set that lack at least one required key.
    """
    sets = _readable_sets(spark, files, from_date, to_date).where(F.col("n_records") > 0)
    per_record = (
        _files_by_set(files, from_date, to_date)
        .where(F.col("readable"))
        .select(F.col("_set_source").alias("source"), F.col("_set_date").alias("batch_date"), F.explode("record_texts").alias("r"))
        .groupBy("source", "batch_date")
        .agg(F.count_if(F.size(_missing_keys(F.col("r"), _required(F.col("source")))) > 0).alias("records_missing"))
    )
    missing = _missing_keys(F.col("_first_record"), _required(F.col("source")))
    return sets.join(per_record, ["source", "batch_date"], "left").select(
        "source",
        "batch_date",
        missing.alias("missing_keys"),
        (F.size(missing) == 0).alias("passed"),
        F.coalesce(F.col("records_missing"), F.lit(0)).cast("bigint").alias("records_missing"),
    )


# JSON texts of the non-numeric values that make a record empty: null, false, "", [] and {}.
_EMPTY_VALUE_TEXTS = ["null", "false", '""', "[]", "{}"]
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _is_empty_value(v: Column) -> Column:
    numeric_zero = F.schema_of_variant(v).rlike(_NUMERIC_VARIANT) & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    return F.is_variant_null(v) | F.to_json(v).isin(_EMPTY_VALUE_TEXTS) | F.coalesce(numeric_zero, F.lit(False))


def is_empty_record(record_text: Column) -> Column:
    """True when every value of the record object is null, false, 0, "", [] or {}.

    A record without keys is empty; a record that is not an object is not.
    """
    values = F.map_values(F.try_variant_get(F.try_parse_json(record_text), "$", "map<string,variant>"))
    return F.coalesce(F.forall(values, _is_empty_value), F.lit(False))


def check_empty_records(spark: SparkSession, files: DataFrame, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Per readable (source, date): records whose values are all empty. A warning only."""
    sets = _readable_sets(spark, files, from_date, to_date)
    per_set = (
        _files_by_set(files, from_date, to_date)
        .where(F.col("readable"))
        .select(F.col("_set_source").alias("source"), F.col("_set_date").alias("batch_date"), F.explode("record_texts").alias("r"))
        .groupBy("source", "batch_date")
        .agg(F.count_if(is_empty_record(F.col("r"))).alias("empty_records"))
    )
    empty = F.coalesce(F.col("empty_records"), F.lit(0)).cast("bigint")
    return sets.join(per_set, ["source", "batch_date"], "left").select(
        "source", "batch_date", empty.alias("empty_records"), (empty > 0).alias("warning")
    )


def today_utc() -> str:
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def raw_gate(spark: SparkSession, files: DataFrame, batch_date=None) -> DataFrame:
    """Gate one batch date: every source checked; a source passes when its envelopes exist,
    parse, hold enough records and the first record has the required keys."""
    day = str(batch_date) if batch_date is not None else today_utc()
    readable = check_raw_readable(spark, files, day, day)
    enough = check_min_records(spark, files, day, day).select("source", F.col("passed").alias("_enough"))
    keys = check_required_keys(spark, files, day, day).select("source", F.col("passed").alias("_keys"))
    empty = check_empty_records(spark, files, day, day).select("source", F.col("empty_records").alias("_empty"))
    j = readable.join(enough, "source", "left").join(keys, "source", "left").join(empty, "source", "left")
    enough_records = F.col("readable") & F.coalesce(F.col("_enough"), F.lit(False))
    keys_present = F.col("readable") & F.coalesce(F.col("_keys"), F.lit(False))
    return j.select(
        "source",
        "file_found",
        "readable",
        enough_records.alias("enough_records"),
        keys_present.alias("keys_present"),
        F.when(F.col("readable"), F.col("_empty")).alias("empty_records"),
        (F.col("file_found") & F.col("readable") & enough_records & keys_present).alias("passed"),
    )


# ---------------------------------------------------------------------------------------------
# Serving checks

ROW_FLOORS = {
    "fact_github_trends": 50,
    "fact_model_metrics": 10,
    "fact_research_trends": 4,
    "fact_executive_kpis": 1,
}
FRESHNESS_DAYS = 2


def check_freshness(kpis: DataFrame | None, as_of=None) -> DataFrame:
    """Newest KPI batch date, its age in days at ``as_of`` and whether it is at most 2 days."""
    as_of_col = F.lit(str(as_of) if as_of is not None else today_utc()).cast("date")
    if kpis is None:
        raise ValueError("the KPI fact table is required")
    latest = kpis.agg(F.max("batch_date").alias("latest"))
    days = F.datediff(as_of_col, F.col("latest"))
    return latest.select(
        "latest",
        days.cast("int").alias("days_old"),
        (F.col("latest").isNotNull() & (days <= FRESHNESS_DAYS)).alias("passed"),
    )


def check_row_floors(spark: SparkSession, facts: dict[str, DataFrame | None]) -> DataFrame:
    """Row counts of the key facts against their floors; a missing table counts 0 rows."""
    parts = []
    for name, floor in ROW_FLOORS.items():
        df = facts.get(name)
        if df is None:
            counts = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        else:
            counts = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", F.lit(floor).cast("bigint").alias("min_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


def health_check(spark: SparkSession, facts: dict[str, DataFrame | None], as_of=None) -> DataFrame:
    """Freshness and row floors as one report, one row per check."""
    fresh = check_freshness(facts["fact_executive_kpis"], as_of).select(
        F.lit("freshness").alias("check_name"),
        F.col("days_old").cast("bigint").alias("value"),
        F.lit(FRESHNESS_DAYS).cast("bigint").alias("threshold"),
        "passed",
    )
    floors = check_row_floors(spark, facts).select(
        F.col("table_name").alias("check_name"),
        F.col("row_count").alias("value"),
        F.col("min_rows").alias("threshold"),
        "passed",
    )
    return fresh.unionByName(floors)
