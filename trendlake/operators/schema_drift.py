"""How the fields of landed records change from one batch date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import parse_date
from trendlake.sources.raw_files import envelope_records

#: Beginnings of the type names of JSON values; all others are numbers.
_TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string"}


def raw_schema_drift(files: DataFrame) -> DataFrame:
    """One row per source, batch date and field of its records, compared with the source's date before.

    ``types`` are the JSON types of the field's values that day. ``change`` is ``added``, ``removed``, ``retyped`` or
    ``none``, and NULL on a source's first date. A removed field has a row on the first date without it.
    """
    records = envelope_records(files).select(
        F.col("env_source").alias("source"), parse_date(F.col("env_batch_date")).alias("batch_date"), F.try_variant_get("record", "$", "map<string,variant>").alias("fields")
    ).where("source IS NOT NULL AND batch_date IS NOT NULL AND fields IS NOT NULL")
    # A record without any field still makes its date one with records.
    values = records.select("source", "batch_date", F.explode_outer("fields").alias("field", "value"))
    kind = F.schema_of_variant("value")
    named = F.lit("number")
    for prefix, name in _TYPES.items():
        named = F.when(kind.startswith(prefix), name).otherwise(named)
    is_null = F.is_variant_null("value")
    daily = values.groupBy("source", "batch_date", "field").agg(
        F.sort_array(F.collect_set(F.when(~is_null, named))).alias("types"), F.count("*").alias("record_count"), F.count_if(is_null).alias("null_count")
    )
    in_order = Window.partitionBy("source").orderBy("batch_date")
    dates = daily.select("source", "batch_date").distinct().select(
        "source", "batch_date", F.lag("batch_date").over(in_order).alias("previous_date"), F.lead("batch_date").over(in_order).alias("next_date")
    )
    fields = daily.where("field IS NOT NULL")
    before = fields.join(dates, ["source", "batch_date"]).where("next_date IS NOT NULL").select("source", F.col("next_date").alias("batch_date"), "field", F.col("types").alias("old_types"))
    both = fields.join(before, ["source", "batch_date", "field"], "full").join(dates, ["source", "batch_date"])
    retyped = (F.size("types") > 0) & (F.size("old_types") > 0) & (F.col("types") != F.col("old_types"))
    change = F.when(F.col("old_types").isNull(), "added").when(F.col("types").isNull(), "removed").when(retyped, "retyped").otherwise("none")
    return both.select(
        "source", "batch_date", "field",
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.when(F.col("previous_date").isNotNull(), change).alias("change"),
    )
