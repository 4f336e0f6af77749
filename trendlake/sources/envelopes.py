"""Landing records as daily envelope files.

For each (source, batch_date) the records are numbered in sighting order with the distributed
``ordered_positions`` helper and cut into chunks of at most ``max_records``, so no file, row or
task has to hold a whole day. Each chunk becomes one envelope row (JSON text) built by Spark;
the rows are written with the text writer partitioned by (source, date, chunk), which puts
each envelope in a file of its own, and the files are then moved to their envelope names:
``<source>/<source>_<date>.json`` for the first chunk and
``<source>/<source>_<date>.part-NNN-KK.json`` for the others (NNN the chunk, KK the count).

Replacing a day moves its previous envelope files to ``_superseded/<run>/`` under the raw
folder rather than deleting them; only the staging folder this run created is removed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.ranking import ordered_positions
from trendlake.operators.silver import run_timestamp
from trendlake.sources.api_pages import sighting_order
from trendlake.sources.storage import layer_path

# Records per envelope file: files of a few to a few tens of megabytes, each read back as one row.
DEFAULT_MAX_RECORDS = 10000
# Concurrent file moves; moves are metadata operations on the shared file system.
_MOVE_THREADS = 16
_PAGE_FIELDS = ["batch_date", "request_seq", "request_label", "page", "pos"]


def envelope_rows(
    records: DataFrame, source: str, run_ts=None, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """One row per envelope file of one source's records: source, batch_date, chunk, body.

    ``records`` are normalised page records with their page columns; the record fields are the
    other columns.
    """
    fields = [c for c in records.columns if c not in _PAGE_FIELDS]
    numbered = ordered_positions(records, sighting_order(), partition_cols=["batch_date"], pos_col="_pos")
    chunked = numbered.withColumn("chunk", ((F.col("_pos") - 1) / F.lit(max_records)).cast("int"))
    ingested = run_timestamp(run_ts)
    per_chunk = chunked.groupBy("batch_date", "chunk").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.struct(*fields).alias("r")))).alias("_recs")
    )
    chunks_per_day = chunked.groupBy("batch_date").agg(F.max("chunk").alias("_last"))
    day = F.date_format("batch_date", "yyyy-MM-dd")
    envelope = F.struct(
        F.lit(source).alias("source"),
        day.alias("batch_date"),
        F.size("_recs").cast("bigint").alias("record_count"),
        F.lit(ingested).alias("ingested_at"),
        F.transform("_recs", lambda x: x["r"]).alias("records"),
    )
    return per_chunk.join(chunks_per_day, "batch_date").select(
        F.lit(source).alias("source"),
        day.alias("batch_date"),
        "chunk",
        (F.col("_last") + 1).alias("chunks"),
        F.size("_recs").cast("bigint").alias("record_count"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("body"),
    )


def envelope_name(source: str, day: str, chunk: int, chunks: int) -> str:
    if chunk == 0:
        return f"{source}/{source}_{day}.json"
    return f"{source}/{source}_{day}.part-{chunk:03d}-{chunks:02d}.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_envelopes(spark: SparkSession, envelopes: DataFrame, raw_root: str) -> DataFrame:
    """Writes envelope rows as files under ``raw_root`` and replaces those days' envelopes.

    Returns one row per (source, batch_date) written with its record and file counts.
    """
    run_id = uuid.uuid4().hex[:12]
    staging = layer_path(raw_root, "_staging", run_id)
    envelopes.select("source", "batch_date", "chunk", "chunks", "record_count", "body").repartition(
        "source", "batch_date", "chunk"
    ).write.mode("errorifexists").partitionBy("source", "batch_date", "chunk", "chunks", "record_count").text(staging)

    fs, staging_path = _fs(spark, staging)
    written = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/source=*/batch_date=*/chunk=*/chunks=*/record_count=*/part-*"))
    moves = []
    days: dict[tuple[str, str], list[int]] = {}  # records and files
    for status in written:
        p = status.getPath()
        count_dir = p.getParent()
        chunks_dir = count_dir.getParent()
        chunk_dir = chunks_dir.getParent()
        day_dir = chunk_dir.getParent()
        src_dir = day_dir.getParent()
        source = src_dir.getName().split("=", 1)[1]
        day = day_dir.getName().split("=", 1)[1]
        chunk = int(chunk_dir.getName().split("=", 1)[1])
        chunks = int(chunks_dir.getName().split("=", 1)[1])
        moves.append((p, source, day, chunk, chunks))
        own = days.setdefault((source, day), [0, 0])
        own[0] += int(count_dir.getName().split("=", 1)[1])
        own[1] += 1

    hpath = spark._jvm.org.apache.hadoop.fs.Path
    root = raw_root.rstrip("/")
    superseded = layer_path(raw_root, "_superseded", run_id)
    retire = []
    for source, day in sorted(days):
        for old in fs.globStatus(hpath(f"{root}/{source}/{source}_{day}.*json")) or []:
            retire.append((old.getPath(), hpath(f"{superseded}/{source}/{old.getPath().getName()}")))
    place = [(p, hpath(f"{root}/{envelope_name(source, day, chunk, chunks)}")) for p, source, day, chunk, chunks in moves]
    for parent in {str(t.getParent()) for _, t in retire + place}:
        fs.mkdirs(hpath(parent))

    def move(pair) -> None:
        if not fs.rename(pair[0], pair[1]):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    # The day's old files are retired before the new ones take their names.
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(move, retire))
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(move, place))
    fs.delete(staging_path, True)
    report = [(source, day, *counts) for (source, day), counts in sorted(days.items())]
    return spark.createDataFrame(report, "source string, day string, record_count bigint, file_count int").select(
        "source", F.col("day").cast("date").alias("batch_date"), "record_count", "file_count"
    )
