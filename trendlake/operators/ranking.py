"""Ranking building blocks that stay distributed.

A window with no ``partitionBy`` moves every row into one task, which is fine for a handful of
aggregated rows and fatal for a large table. The helpers here give exact global positions,
dense ranks and running sums without such a window:

* ``ordered_positions`` range-partitions the input on the sort key, writes it to the shared
  checkpoint folder, numbers rows inside each range partition, and adds the sizes of the partitions before it. Only one row per range
  partition ever meets in a single task.
* ``dense_rank_by`` ranks the *distinct* values of a column that way and joins the ranks back.
* ``top_k`` is a sort-and-limit, which Spark runs as a per-partition top-k followed by a merge
  of at most ``k`` rows per partition (``TakeOrderedAndProject``).

Ranks of the rows of a top-k list need no global work at all: every larger value is already in
the list, so a dense rank over the ``k`` rows is the dense rank over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.sources.storage import shared_root

_RP = "_range_part"


def _range_partitions(df: DataFrame) -> int:
    """Number of range partitions: the session's shuffle partition count."""
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(n))
    except ValueError:
        return 200


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``.

    Written as ``row_number() == 1`` so that Spark plans a ``WindowGroupLimit`` on the map side
    of the shuffle: each task keeps only its best row per key before the exchange, so a key that
    holds a large share of the rows does not send them all to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def dense_rank_small(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Dense rank over a DataFrame whose size is bounded (a top-k list or a small dimension)."""
    o = F.col(value).desc() if descending else F.col(value).asc()
    return df.withColumn(out, F.dense_rank().over(Window.orderBy(o)))


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    weight: Column | None = None,
    pos_col: str = "_pos",
    cum_col: str | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row in ``order`` (within ``partition_cols`` if given).

    With ``weight`` and ``cum_col``, also adds the inclusive running sum of ``weight`` in the same
    order. The order must be total (no ties) for positions to be deterministic.
    """
    part_cols = [F.col(c) for c in partition_cols]
    w_val = weight if weight is not None else F.lit(1)
    shared_root(df.sparkSession)  # where checkpoints go
    # Read twice below. Each computation would sample range bounds of its own, so it is written once.
    ranged = df.repartitionByRange(_range_partitions(df), *part_cols, *order).withColumn(
        _RP, F.spark_partition_id()
    ).withColumn("_w", w_val.cast("bigint")).checkpoint()

    sizes = ranged.groupBy(*partition_cols, _RP).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_wsum")
    )
    before = Window.partitionBy(*part_cols).orderBy(_RP).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *partition_cols,
        _RP,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_wsum").over(before), F.lit(0)).alias("_w_off"),
    )
    if not partition_cols:
        # One row per range partition: its size is bounded by the partition count.
        offsets = F.broadcast(offsets)

    local = Window.partitionBy(*part_cols, F.col(_RP)).orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_lpos", F.row_number().over(local))
    if cum_col:
        numbered = numbered.withColumn("_lcum", F.sum("_w").over(running))
    out = join_null_safe(numbered, offsets, [*partition_cols, _RP]).withColumn(
        pos_col, F.col("_n_off") + F.col("_lpos")
    )
    if cum_col:
        out = out.withColumn(cum_col, F.col("_w_off") + F.col("_lcum"))
    return out.drop(_RP, "_w", "_lpos", "_lcum", "_n_off", "_w_off")


def dense_rank_by(
    df: DataFrame,
    value: str,
    out: str,
    partition_cols: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Exact dense rank of the non-NULL ``value`` over the whole DataFrame (or per partition).

    Ranks the distinct values (at most one per value, far fewer than rows for counts and sums)
    with ``ordered_positions`` and joins them back on the value.
    """
    o = F.col(value).desc() if descending else F.col(value).asc()
    distinct_vals = df.select(*partition_cols, value).where(F.col(value).isNotNull()).distinct()
    ranks = ordered_positions(distinct_vals, [o], partition_cols, pos_col=out).withColumn(
        out, F.col(out).cast("int")
    )
    return join_null_safe(df, ranks, [*partition_cols, value], "left")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL (a NULL group key is a group of its own)."""
    renamed = right.select(
        *[F.col(c).alias(f"_key_{c}") for c in cols], *[c for c in right.columns if c not in cols]
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_key_{c}" for c in cols])
