"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trendlake.sources.storage import shared_root


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared root and returns it read back.

    The copy cuts the lineage, survives lost executors, and lets several readers scan only the
    columns they need instead of computing ``df`` again.
    """
    path = f"{shared_root(df.sparkSession).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
