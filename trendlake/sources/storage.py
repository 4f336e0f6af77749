"""Where the layers live on shared storage, and how they are written and read back.

Layout under one warehouse root (a folder every executor can reach)::

    <root>/raw/<source>/<source>_<date>[.part-NNN-KK].json   landed envelopes
    <root>/silver/<source>/batch_date=<date>/                 Silver, partitioned by date
    <root>/gold/<area>/<table>/                                Gold, unpartitioned
    <root>/serving/<table>/                                    serving facts and dimensions

Writes replace their target; Silver can also replace single date partitions only. Row counts
are taken with ``DataFrame.observe`` during the write instead of a second pass over the data.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SOURCES = ("github", "huggingface", "arxiv")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir"),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Where it is not set, a session on a single machine (``local[...]``) gets a new temporary
    folder, kept for the session; on a cluster, where executors have disks of their own, this
    raises.
    """
    base = checkpoint_root(spark)
    if base:
        return base
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
    return spark.sparkContext.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, without its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """The warehouse root: the given folder, else ``trendlake`` in the shared folder."""
    return root or f"{shared_root(spark).rstrip('/')}/trendlake"


def layer_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def silver_path(root: str, source: str) -> str:
    return layer_path(root, "silver", source)


def gold_path(root: str, table: str) -> str:
    return layer_path(root, "gold", table)


def serving_path(root: str, table: str) -> str:
    return layer_path(root, "serving", table)


def raw_root(root: str) -> str:
    return layer_path(root, "raw")


def write_counted(df: DataFrame, write) -> int:
    """Runs ``write(observed_df)`` and returns the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def write_silver(df: DataFrame, path: str, only_dates: bool = False, cluster_by: list[str] | None = None) -> int:
    """Writes a Silver table as Snappy Parquet partitioned by ``batch_date``.

    By default the whole table is replaced. With ``only_dates`` only the date partitions present
    in ``df`` are replaced and every other partition is left untouched.

    With ``cluster_by`` the rows are first range-partitioned on (batch_date, key): each task then
    writes one contiguous key range, so a date gets a few large sorted files instead of one small
    file per task, and a date holding many rows is still split across tasks by key.
    """
    mode = "dynamic" if only_dates else "static"
    if cluster_by:
        df = df.repartitionByRange(F.col("batch_date"), *[F.col(c) for c in cluster_by]).sortWithinPartitions(
            "batch_date", *cluster_by
        )
    return write_counted(
        df,
        lambda d: d.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("compression", "snappy")
        .partitionBy("batch_date")
        .parquet(path),
    )


def read_silver(spark: SparkSession, path: str, columns: list[str], batch_date=None, schema=None) -> DataFrame:
    """Reads every date partition of a Silver table (or one date), columns in Silver order.

    With a declared ``schema`` (which includes ``batch_date``) an empty table reads as empty.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if batch_date is not None:
        df = df.where(F.col("batch_date") == F.lit(str(batch_date)).cast("date"))
    return df.select(*columns)


def write_table(df: DataFrame, path: str) -> int:
    """Replaces an unpartitioned Parquet table and returns the rows written."""
    return write_counted(df, lambda d: d.write.mode("overwrite").option("compression", "snappy").parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a multi-file Parquet table as one DataFrame."""
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """The local file system path of a ``file:`` URI or plain path."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
