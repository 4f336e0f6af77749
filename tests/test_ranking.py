"""The distributed ranking helpers agree with Spark's window functions on data full of ties."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlake.operators.ranking import best_per_key, dense_rank_by, ordered_positions


def _tied(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.randint(0, 40) * rnd.choice([1, 1, 1, 100])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, grp string, v long").repartition(7)


def test_dense_rank_matches_window(spark):
    df = _tied(spark)
    ours = dense_rank_by(df, "v", "r").select("id", "r")
    ref = df.select("id", F.dense_rank().over(Window.orderBy(F.col("v").desc())).alias("r"))
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_dense_rank_per_partition_matches_window(spark):
    df = _tied(spark)
    ours = dense_rank_by(df, "v", "r", partition_cols=["grp"]).select("id", "r")
    ref = df.select("id", F.dense_rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc())).alias("r"))
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_positions_and_running_sum_match_window(spark):
    df = _tied(spark)
    order = [F.col("v").asc(), F.col("id").asc()]
    ours = ordered_positions(df, order, weight=F.col("v"), pos_col="p", cum_col="c").select("id", "p", "c")
    w = Window.orderBy(*order)
    ref = df.select(
        "id",
        F.row_number().over(w).alias("p"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("c"),
    )
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_best_per_key_keeps_one_row_per_key(spark):
    df = _tied(spark)
    best = best_per_key(df, ["grp"], [F.col("v").desc(), F.col("id").asc()]).orderBy("grp").collect()
    expected = (
        df.groupBy("grp").agg(F.min_by("id", F.struct(-F.col("v"), F.col("id"))).alias("id")).orderBy("grp").collect()
    )
    assert [(r.grp, r.id) for r in best] == [(r.grp, r.id) for r in expected]


def test_null_partition_key_is_its_own_group(spark):
    rows = [(1, None, 5), (2, None, 5), (3, None, 9), (4, "a", 1)]
    df = spark.createDataFrame(rows, "id long, grp string, v long")
    got = {r.id: r.r for r in dense_rank_by(df, "v", "r", partition_cols=["grp"]).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1}
