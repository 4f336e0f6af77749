"""Mixing sources to target shares by repeating or leaving out whole documents.

Each source gets a target in words. A document's expected number of copies is its source's target
over the source's size; the whole part is certain, and pivotal sampling decides the fraction: two
documents exchange mass, in words, until one of them has none or a full copy, in a random direction
whose odds keep every expectation. Groups of documents are settled in parallel and each passes on
at most one undecided document, so a few levels of a reduction tree settle a source of any size,
and the words taken from it miss the target by less than one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.operators.ranking import join_null_safe

#: Weights of the sources in order of their names, repeating; a null name comes last.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words.
SHARE = 1.5
#: Most times that a source's words may be taken.
MOST_COPIES = 2.0
#: Documents that one group of the reduction tree settles, on average.
FAN_IN = 32

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    ``share`` of all words is dealt by weight. No target exceeds ``most`` times its source's size;
    what is cut off goes to the other sources by weight, until none is above. That is a common
    level (words per unit of weight) for all sources that aren't full, found by summing up the
    sources in the order in which they fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_place", F.row_number().over(by_name) - 1)
    weighed = ranked.withColumn("_weight", F.get(cycle, F.col("_place") % len(weights)))
    fills = weighed.withColumn("_fills_at", most * F.col("source_size") / F.col("_weight"))
    up_to = Window.orderBy("_fills_at", "_place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum(most * F.col("source_size")).over(up_to), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(up_to), F.lit(0.0))
    level_here = (share * F.sum("source_size").over(everything) - before) / weight_left
    levels = fills.withColumn("_level", level_here)
    # The first source that the level doesn't fill sets it for all that follow.
    level = F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_place", "_level"))).over(everything)["_level"]
    target = F.least(most * F.col("source_size"), F.coalesce(level, F.col("_fills_at")) * F.col("_weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target", "_place", "_items")


def _chance(*of: Column) -> Column:
    """A number from 0 up to 1 that depends on nothing but its arguments."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _settle(state: Column, x: Column) -> Column:
    """Moves mass between the undecided document of ``state`` and ``x`` until one is decided."""
    c = state["open"]
    c_has, c_lacks = c["part"] * c["mass"], (1 - c["part"]) * c["mass"]
    x_has, x_lacks = x["part"] * x["mass"], (1 - x["part"]) * x["mass"]
    to_x, to_c = F.least(c_has, x_lacks), F.least(c_lacks, x_has)
    give = _chance(c["key"], x["key"], F.lit("pair")) * (to_x + to_c) < to_c

    def bounded(part: Column) -> Column:
        return F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))

    def outcome(decided: Column, part: float, left: Column, rest: Column) -> Column:
        return F.struct(
            left.withField("part", bounded(rest)).alias("open"),
            F.concat(state["done"], F.array(decided.withField("part", F.lit(part)))).alias("done"),
        )

    return (
        F.when(c.isNull(), F.struct(x.alias("open"), state["done"].alias("done")))
        .when(give & (c_has <= x_lacks), outcome(c, 0.0, x, x["part"] + c_has / x["mass"]))
        .when(give, outcome(x, 1.0, c, c["part"] - x_lacks / c["mass"]))
        .when(c_lacks <= x_has, outcome(c, 1.0, x, x["part"] - c_lacks / x["mass"]))
        .otherwise(outcome(x, 0.0, c, c["part"] + x_has / c["mass"]))
    )


def pivotal_rounding(items: DataFrame, largest: int) -> DataFrame:
    """Rounds every ``part`` between 0 and 1 to 0 or 1, keeping the sum of ``part * mass`` by place.

    ``items`` has ``place`` (int), ``members`` (items of the place), ``key`` (struct), ``mass`` over
    0 and ``part``; ``largest`` is the highest number of members. Of each place's last undecided
    item the nearer whole number is taken.
    """
    item = F.struct((-F.col("mass")).alias("first"), F.xxhash64("key").alias("order"), "key", "mass", "part")
    decided, level = [], 0
    groups = max(1, math.ceil(largest / FAN_IN))
    while True:
        share = F.ceil(F.col("members") / float(FAN_IN ** (level + 1)))
        folded = (
            items.groupBy("place", "members", F.pmod(F.xxhash64("key", F.lit(level)), share).alias("group"))
            .agg(F.array_sort(F.collect_list(item)).alias("all"))
            .select("place", "members", F.expr("all"), F.slice("all", 1, 0).alias("none"))
            .select(
                "place",
                "members",
                F.aggregate("all", F.struct(F.get("none", F.lit(0)).alias("open"), F.col("none").alias("done")), _settle).alias("end"),
            )
            .select("place", "members", F.explode(F.concat("end.done", F.array("end.open"))).alias("item"))
            .select("place", "members", "item.key", "item.mass", "item.part")
        )
        folded = written(folded, f"mix-level-{level}")
        undecided = (F.col("part") > 0) & (F.col("part") < 1)
        decided.append(folded.where(~undecided))
        items = folded.where(undecided)
        if groups == 1:
            break
        groups, level = math.ceil(groups / FAN_IN), level + 1
    out = items.withColumn("part", F.round("part"))
    for more in decided:
        out = out.unionByName(more)
    return out


def mix_plan(docs: DataFrame, **targets) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``, without the texts.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words). A null text has no words; a document without words is taken
    once, or never if its source's target is 0. Null sources form one source. Rows that repeat both
    id and text are decided together. Reruns give the same plan.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_hash"))
    items = written(rows.groupBy("doc_id", "source", "size", "text_hash").agg(F.count("*").alias("rows")), "mix-items")
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count_if(F.col("size") > 0).alias("_items"))
    sources = written(source_targets(sizes, **targets), "mix-sources")
    largest = sources.agg(F.max("_items")).first()[0] or 0

    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0))
    planned = join_null_safe(items, sources, ["source"]).withColumn("_whole", F.floor(ratio)).withColumn("_part", ratio - F.col("_whole"))
    key = F.struct("doc_id", "text_hash", "source")
    open_items = planned.where((F.col("size") > 0) & (F.col("_part") > 0)).select(
        F.col("_place").alias("place"), F.col("_items").alias("members"), key.alias("key"),
        (F.col("size") * F.col("rows")).cast("double").alias("mass"), F.col("_part").alias("part"),
    )
    rounded = pivotal_rounding(open_items, largest).select("key.*", F.col("part").cast("long").alias("_extra"))
    joined = join_null_safe(planned, rounded, ["doc_id", "text_hash", "source"], "left")
    extra = F.coalesce("_extra", F.when(F.col("_part") > 0, F.lit(1)).otherwise(F.lit(0)))
    return (
        joined.withColumn("copies", F.col("_whole") + extra)
        .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged."""
    plan = mix_plan(docs, **targets).where(F.col("copies") > 0).select("doc_id", "text_hash", "copies").distinct()
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text_hash"), F.col("copies").alias("_copies"))
    taken = keyed.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*[F.col(f"`{c}`") for c in docs.columns])
