"""Land API pages continuously as envelope files, with Structured Streaming.

Pages are read as a file stream. Each micro-batch is normalised per source and reduced to the
first sighting of every entity per day; those sightings are merged with the stored sightings
of the same (source, date), keeping the earliest by request, page and position, so a page that
arrives late still takes its place. The days a micro-batch touched are then landed again as
envelope files (replacing that day's files). Merges are idempotent and progress is kept in the
checkpoint location, so a restart neither loses nor doubles records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.ranking import best_per_key
from trendlake.sources import records as rec
from trendlake.sources import storage
from trendlake.sources.api_pages import entity_id, normalized_pages, sighting_order
from trendlake.sources.envelopes import DEFAULT_MAX_RECORDS, envelope_rows, write_envelopes


def _state_path(root: str, source: str) -> str:
    return storage.layer_path(root, "_state", "pages", source)


def _merge(spark: SparkSession, root: str, max_records: int):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        envelopes = []
        for source, recs in normalized_pages(batch).items():
            if "request_label" not in recs.columns:
                recs = recs.withColumn("request_label", F.lit(None).cast("string"))
            firsts = best_per_key(recs.withColumn("_id", entity_id(source)), ["batch_date", "_id"], sighting_order())
            dates = [r["batch_date"] for r in firsts.select("batch_date").distinct().collect()]
            if not dates:
                continue
            state = _state_path(root, source)
            candidates = firsts
            if storage.table_exists(spark, state):
                stored = spark.read.parquet(state).where(F.col("batch_date").isin(dates))
                candidates = candidates.unionByName(stored.select(*firsts.columns))
            merged = best_per_key(candidates, ["batch_date", "_id"], sighting_order()).checkpoint()
            storage.write_silver(merged, state, only_dates=True)
            envelopes.append(envelope_rows(merged.drop("_id"), source, None, max_records))
        if envelopes:
            rows = envelopes[0]
            for e in envelopes[1:]:
                rows = rows.unionByName(e)
            write_envelopes(spark, rows, storage.raw_root(root))

    return merge


def stream_land_payloads(
    spark: SparkSession,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    max_records: int = DEFAULT_MAX_RECORDS,
):
    """Starts the landing stream over page files in ``landing``; returns the ``StreamingQuery``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(rec.API_PAGES).option("recursiveFileLookup", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(_merge(spark, root, max_records))
        .option("checkpointLocation", storage.layer_path(root, "_streams", "pages"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records landed per (source, batch_date) so far."""
    parts = []
    for source in storage.SOURCES:
        state = _state_path(root, source)
        if storage.table_exists(spark, state):
            parts.append(
                spark.read.parquet(state).groupBy("batch_date").agg(F.count(F.lit(1)).alias("record_count")).select(
                    F.lit(source).alias("source"), "batch_date", "record_count"
                )
            )
    if not parts:
        return spark.createDataFrame([], "source string, batch_date date, record_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_to_end(spark: SparkSession, landing: str, root: str, file_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Lands every page file in ``landing`` and returns the records per (source, date)."""
    query = stream_land_payloads(spark, landing, root, file_glob, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landed_counts(spark, root)
