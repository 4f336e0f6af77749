"""Keep Silver current while record files arrive, with Structured Streaming.

Record files land in a folder; a file stream reads them with the declared record schema and
``foreachBatch`` merges each micro-batch into the Silver table:

* repos and models: the micro-batch is cast, cleaned and reduced to its best row per
  (id, batch_date); those rows are merged with the stored rows of the same dates, and only the
  partitions of those dates are rewritten (dynamic partition overwrite). A late envelope
  therefore changes only its own date, and a stronger row wins whenever it arrives.
* papers: an upsert keyed by paper_id. A paper's versions always live in the same bucket
  (``pmod(xxhash64(paper_id), buckets)``), so a micro-batch rewrites only the buckets of the
  papers it carries, and a newer version replaces the stored one even when its batch date
  differs.

The merge keeps a state table beside Silver holding each stored row's landing position, so
that ties are broken exactly as the batch refresh breaks them. Every merge is idempotent: a
micro-batch replayed after a restart (progress is kept in the checkpoint location) leaves the
same tables, so nothing is lost or doubled. The merged rows are checkpointed before they are
written, which cuts their lineage from the partitions they overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import silver
from trendlake.operators.ranking import best_per_key
from trendlake.sources import records as rec
from trendlake.sources import storage

_LANDING = ["ingested_at", "file_name", "seq"]
KEYED_BY_DATE = {
    "github": dict(
        table="repo_records",
        prepare=lambda d: silver.clean_repos(silver.cast_repos(d)),
        dedup=silver.dedup_repos,
        flag=silver.flag_repos,
        keys=["repo_id", "batch_date"],
    ),
    "huggingface": dict(
        table="model_records",
        prepare=lambda d: silver.clean_models(silver.cast_models(d)),
        dedup=silver.dedup_models,
        flag=silver.flag_models,
        keys=["model_id", "batch_date"],
    ),
}
PAPER_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    return storage.table_exists(spark, path)


def _merge_by_date(spark: SparkSession, source: str, silver_path: str, state_path: str):
    spec = KEYED_BY_DATE[source]

    def merge(batch: DataFrame, epoch_id: int) -> None:
        best = spec["dedup"](spec["prepare"](batch))
        # The dates a micro-batch touches: at most one per batch date.
        dates = [r["batch_date"] for r in best.select("batch_date").distinct().collect() if r["batch_date"] is not None]
        if not dates:
            return
        candidates = best
        if _exists(spark, state_path):
            stored = spark.read.parquet(state_path).where(F.col("batch_date").isin(dates))
            candidates = candidates.unionByName(stored, allowMissingColumns=False)
        merged = spec["dedup"](candidates).checkpoint()
        storage.write_silver(merged, state_path, only_dates=True)
        storage.write_silver(spec["flag"](merged, None), silver_path, only_dates=True)

    return merge


def _paper_state(df: DataFrame) -> DataFrame:
    return df.withColumn("paper_bucket", F.pmod(F.xxhash64("paper_id"), F.lit(PAPER_BUCKETS)).cast("int"))


def _merge_papers(spark: SparkSession, silver_path: str):
    kept = [c for c in silver.PAPER_COLUMNS if c not in ("is_high_quality", "silver_ingested_at")] + _LANDING

    def merge(batch: DataFrame, epoch_id: int) -> None:
        best = _paper_state(silver.dedup_papers(silver.prepare_papers(batch)).select(*kept))
        # The buckets a micro-batch touches: at most PAPER_BUCKETS values.
        buckets = [r["paper_bucket"] for r in best.select("paper_bucket").distinct().collect()]
        if not buckets:
            return
        candidates = best
        if _exists(spark, silver_path):
            stored = spark.read.parquet(silver_path).where(F.col("paper_bucket").isin(buckets))
            candidates = candidates.unionByName(stored.select(*kept, "paper_bucket"))
        merged = best_per_key(candidates, ["paper_id"], silver.paper_version_order()).checkpoint()
        stamped = silver.flag_papers(merged, None).join(
            merged.select("paper_id", "paper_bucket", *_LANDING), "paper_id"
        )
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("paper_bucket").parquet(
            silver_path
        )

    return merge


def _records_stream(
    spark: SparkSession, landing: str, table: str, files_per_trigger: int | None, file_glob: str | None
) -> DataFrame:
    # Files may land in sub-folders (one per writer or day); all of them are read.
    reader = spark.readStream.schema(rec.RECORD_SCHEMAS[table]).option("recursiveFileLookup", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def stream_silver(
    spark: SparkSession,
    source: str,
    landing: str,
    root: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Starts the stream that keeps one Silver table current; returns the ``StreamingQuery``.

    ``landing`` is the folder the record files of ``source`` arrive in (only the files matching
    ``file_glob`` when given). Silver goes to
    ``<root>/silver/<source>``, its merge state and the stream's progress beside it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    silver_path = storage.silver_path(root, source)
    progress = storage.layer_path(root, "_streams", source)
    if source == "arxiv":
        merge = _merge_papers(spark, silver_path)
        table = "paper_records"
    else:
        merge = _merge_by_date(spark, source, silver_path, storage.layer_path(root, "_state", source))
        table = KEYED_BY_DATE[source]["table"]
    writer = _records_stream(spark, landing, table, files_per_trigger, file_glob).writeStream.foreachBatch(merge).option(
        "checkpointLocation", progress
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_silver(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The Silver table a stream maintains, with the Silver columns only."""
    cols = {"github": silver.REPO_COLUMNS, "huggingface": silver.MODEL_COLUMNS, "arxiv": silver.PAPER_COLUMNS}[source]
    return spark.read.parquet(storage.silver_path(root, source)).select(*cols)


def run_to_end(
    spark: SparkSession,
    source: str,
    landing: str,
    root: str,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Processes every file in ``landing`` and returns the resulting Silver table."""
    query = stream_silver(spark, source, landing, root, files_per_trigger, available_now=True, file_glob=file_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_streamed_silver(spark, root, source)
