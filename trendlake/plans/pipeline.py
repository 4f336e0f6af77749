"""End-to-end jobs: Silver refresh, Gold refresh, serving load, rebuild and the daily run.

Each job reads its inputs, writes its outputs under a warehouse root and returns a small
report DataFrame. A job that processes several tables isolates failures: every table is
attempted, and ``JobFailed`` is raised at the end if any failed. Writes replace their targets,
so a rerun after a stop gives the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold, serving, silver
from trendlake.operators.quality import CheckFailed, check_min_records, check_raw_readable, check_required_keys, raise_if_failed, raw_gate
from trendlake.sources import raw_files as rawf
from trendlake.sources import storage
from trendlake.sources.api_pages import first_sightings, normalized_pages
from trendlake.sources.envelopes import DEFAULT_MAX_RECORDS, envelope_rows, write_envelopes


log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """A job finished with at least one failed table."""


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC, which all date parts and serving times assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


SILVER_KEYS = {"github": "repo_id", "huggingface": "model_id", "arxiv": "paper_id"}

SILVER_BUILDERS: dict[str, tuple[Callable, list[str]]] = {
    "github": (silver.silver_repos, silver.REPO_COLUMNS),
    "huggingface": (silver.silver_models, silver.MODEL_COLUMNS),
    "arxiv": (silver.silver_papers, silver.PAPER_COLUMNS),
}


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def silver_refresh(
    spark: SparkSession,
    records: dict[str, DataFrame],
    root: str,
    run_ts=None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Rebuilds the Silver table of each source in ``records`` (source name to record rows).

    Report: source, raw_rows, silver_rows, status ('ok' or 'failed').
    """
    use_utc(spark)
    run_ts = silver.run_timestamp(run_ts)
    rows = []
    for source, recs in records.items():
        build, _ = SILVER_BUILDERS[source]
        try:
            # Raw rows are counted while the same scan feeds the write.
            raw_obs = Observation()
            observed = recs.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
            written = storage.write_silver(
                build(observed, run_ts), storage.silver_path(root, source), cluster_by=[SILVER_KEYS[source]]
            )
            rows.append((source, int(raw_obs.get["rows"]), written, "ok"))
        except Exception:  # one source failing must not stop the others
            log.exception("Silver refresh of %s failed", source)
            rows.append((source, None, None, "failed"))
    report = _report(spark, rows, "source string, raw_rows bigint, silver_rows bigint, status string")
    if raise_on_failure and any(r[3] != "ok" for r in rows):
        raise JobFailed(f"silver refresh failed for {[r[0] for r in rows if r[3] != 'ok']}")
    return report


def silver_schema(spark: SparkSession, source: str):
    """The declared schema of a Silver table: its builder's output schema."""
    build, _ = SILVER_BUILDERS[source]
    empty = spark.createDataFrame([], records_schema(source))
    return build(empty).schema


def records_schema(source: str) -> str:
    from trendlake.sources.records import RECORD_SCHEMAS, TABLE_OF_SOURCE

    return RECORD_SCHEMAS[TABLE_OF_SOURCE[source]]


def read_silver_table(spark: SparkSession, root: str, source: str, batch_date=None) -> DataFrame:
    """One Silver table read with its declared schema (an empty table reads as empty)."""
    _, cols = SILVER_BUILDERS[source]
    return storage.read_silver(spark, storage.silver_path(root, source), cols, batch_date, silver_schema(spark, source))


def read_silver_tables(spark: SparkSession, root: str, batch_date=None) -> dict[str, DataFrame]:
    """The three Silver tables; with ``batch_date``, repos and models of that date only."""
    out = {}
    for source in SILVER_BUILDERS:
        day = batch_date if source != "arxiv" else None
        out[source] = read_silver_table(spark, root, source, day)
    return out


def gold_tables(repos: DataFrame, models: DataFrame, papers: DataFrame, batch_date=None) -> dict[str, DataFrame]:
    """The eleven Gold tables, by their path under the Gold root. None reads another."""
    return {
        "github_trends/top_repos": gold.top_repos(repos),
        "github_trends/language_stats": gold.language_stats(repos),
        "github_trends/topic_trends": gold.topic_trends(repos),
        "github_trends/org_leaderboard": gold.org_leaderboard(repos),
        "ai_models/top_models": gold.top_models(models),
        "ai_models/author_leaderboard": gold.author_leaderboard(models),
        "ai_models/pipeline_summary": gold.task_summary(models),
        "research_trends/category_trends": gold.category_trends(papers),
        "research_trends/prolific_authors": gold.prolific_authors(papers),
        "research_trends/cross_disciplinary": gold.cross_disciplinary(papers),
        "executive_metrics/kpis": gold.executive_kpis(repos, models, papers, batch_date),
    }


def write_gold_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, run_ts=None, raise_on_failure: bool = True
) -> DataFrame:
    """Writes each Gold table with ``gold_created_at``; report: table_name, row_count, status."""
    stamp = silver.run_ts_col(silver.run_timestamp(run_ts))
    rows = []
    for name, df in tables.items():
        try:
            n = storage.write_table(df.withColumn("gold_created_at", stamp), storage.gold_path(root, name))
            rows.append((name, n, "ok"))
        except Exception:  # one table failing must not stop the others
            log.exception("Gold table %s failed", name)
            rows.append((name, None, "failed"))
    report = _report(spark, rows, "table_name string, row_count bigint, status string")
    if raise_on_failure and any(r[2] != "ok" for r in rows):
        raise JobFailed(f"gold refresh failed for {[r[0] for r in rows if r[2] != 'ok']}")
    return report


def gold_refresh(spark: SparkSession, root: str, run_ts=None, batch_date=None, papers: DataFrame | None = None) -> DataFrame:
    """Rebuilds all eleven Gold tables from Silver (all dates, or one date with ``batch_date``).

    For one date, repos and models are that date's rows and papers are ``papers`` (the Silver
    papers as they stood that day), which the caller provides.
    """
    use_utc(spark)
    s = read_silver_tables(spark, root, batch_date)
    paper_rows = papers if papers is not None else s["arxiv"]
    tables = gold_tables(s["github"], s["huggingface"], paper_rows, batch_date)
    return write_gold_tables(spark, tables, root, run_ts)


def serving_load(spark: SparkSession, root: str, batch_date=None, run_ts=None, raise_on_failure: bool = True) -> DataFrame:
    """Loads ten Gold tables into their serving facts; report: table_name, status, rows."""
    use_utc(spark)
    rows = []
    for fact, source in serving.FACT_SOURCES.items():
        path = storage.gold_path(root, source)
        try:
            if not storage.table_exists(spark, path):
                rows.append((fact, "skipped", None))
                continue
            df = serving.conform(storage.read_table(spark, path), fact, batch_date, run_ts)
            n = storage.write_table(df, storage.serving_path(root, fact))
            rows.append((fact, "ok", n))
        except Exception:  # every fact is attempted
            log.exception("Loading %s failed", fact)
            rows.append((fact, "failed", None))
    report = _report(spark, rows, "table_name string, status string, rows bigint")
    if raise_on_failure and any(r[1] == "failed" for r in rows):
        raise JobFailed(f"serving load failed for {[r[0] for r in rows if r[1] == 'failed']}")
    return report


def star_schema_load(spark: SparkSession, root: str, batch_date=None, run_ts=None, raise_on_failure: bool = True) -> DataFrame:
    """Fills both dimensions and the ten facts from the Silver and Gold tables under ``root``.

    Rows that break a not-null or length rule go to ``<root>/rejects/<table>`` with the rules they break. A table
    whose other rows repeat a unique key fails and keeps its earlier contents. Every table is tried; the
    report (``table_name``, ``status``, ``rows``, ``rejected``) is also written to ``<root>/reports/star_schema_load``
    before ``JobFailed`` is raised for failed tables.
    """
    use_utc(spark)

    def source(table: str) -> DataFrame | None:
        if table == "dim_repositories":
            return serving.dim_repositories(read_silver_table(spark, root, "github"), run_ts)
        if table == "dim_models":
            return serving.dim_models(read_silver_table(spark, root, "huggingface"), run_ts)
        path = storage.gold_path(root, serving.FACT_SOURCES[table])
        return serving.conform(storage.read_table(spark, path), table, batch_date, run_ts) if storage.table_exists(spark, path) else None

    rows = []
    for table in serving.SERVING_TABLES:
        try:
            loaded = source(table)
            if loaded is None:
                rows.append((table, "skipped", None, None))
                continue
            # Read several times below, so computed once.
            checked = storage.settled(loaded.withColumn("broken_rules", serving.broken_rules(table)))
            good = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
            repeated = [c for c in serving.UNIQUE.get(table, []) if not good.groupBy(c).count().where("count > 1").isEmpty()]
            if repeated:
                raise CheckFailed(f"{table}: repeated values of {repeated}")
            rejected = storage.write_table(checked.where(F.size("broken_rules") > 0), storage.layer_path(root, "rejects", table))
            rows.append((table, "ok", storage.write_table(good, storage.serving_path(root, table)), rejected))
        except Exception:  # every table is attempted
            log.exception("Loading %s failed", table)
            rows.append((table, "failed", None, None))
    report = _report(spark, rows, "table_name string, status string, rows bigint, rejected bigint")
    storage.write_table(report, storage.layer_path(root, "reports", "star_schema_load"))
    if raise_on_failure and any(r[1] == "failed" for r in rows):
        raise JobFailed(f"star schema load failed for {[r[0] for r in rows if r[1] == 'failed']}")
    return report


def read_serving(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """Every serving table that exists, by name (None when missing)."""
    out = {}
    for name in serving.SERVING_TABLES:
        path = storage.serving_path(root, name)
        out[name] = storage.read_table(spark, path) if storage.table_exists(spark, path) else None
    return out


def rebuild_from_raw(
    spark: SparkSession, files: DataFrame, root: str, run_ts=None, gate_date=None
) -> DataFrame:
    """Raw envelopes to Silver, Gold and serving, optionally gated on one date's raw checks."""
    use_utc(spark)
    run_ts = silver.run_timestamp(run_ts)
    if gate_date is not None:
        raise_if_failed(raw_gate(spark, files, gate_date), what=f"raw gate for {gate_date}")
    # Each envelope is parsed once into a staging table of record texts (which also cuts the
    # lineage of the long rebuild); the three Silver builds read their slices of it.
    staging = storage.layer_path(root, "_staging", "envelope_records")
    storage.write_table(rawf.staged_envelope_records(files), staging)
    staged = storage.read_table(spark, staging)
    records = {source: rawf.record_rows(files, source, staged) for source in SILVER_BUILDERS}
    silver_refresh(spark, records, root, run_ts)
    gold_refresh(spark, root, run_ts)
    return serving_load(spark, root, run_ts=run_ts)


def land_payloads(
    spark: SparkSession, pages: DataFrame | Sequence[DataFrame], raw_root: str, run_ts=None, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Lands the pages of one or several tables as daily envelope files.

    Report: source, batch_date, record_count, file_count for each day written.
    """
    use_utc(spark)
    return write_envelopes(spark, page_envelopes([pages] if isinstance(pages, DataFrame) else pages, run_ts, max_records), raw_root)


def page_envelopes(pages: Sequence[DataFrame], run_ts=None, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The daily envelopes of one or several page tables: records normalised, first sightings only."""
    run_ts = silver.run_timestamp(run_ts)
    tables = [normalized_pages(table) for table in pages]
    rows = []
    for source in SILVER_BUILDERS:
        firsts = first_sightings([t[source] for t in tables], source)
        if "request_label" not in firsts.columns:
            firsts = firsts.withColumn("request_label", F.lit(None).cast("string"))
        rows.append(envelope_rows(firsts, source, run_ts, max_records))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def backfill_missing_days(
    spark: SparkSession, files: DataFrame, pages: Sequence[DataFrame], root: str, from_date, to_date, run_ts=None
) -> DataFrame:
    """Lands the days of a range that have no envelope, from stored pages, and rebuilds all tables.

    ``files`` are the envelopes landed elsewhere; those under ``<root>/raw`` count too. New envelopes go there if they
    hold enough records with the required keys, else to ``<root>/rejected``, which nothing reads. Report: source,
    batch_date, record_count and status (``filled``, ``rejected`` or ``no_records``) for each missing day.
    """
    use_utc(spark)
    run_ts, day = silver.run_timestamp(run_ts), ["source", "batch_date"]
    raw_root, rejected_root = storage.raw_root(root), storage.layer_path(root, "rejected")
    known = files.select("path", "source", "body").unionByName(rawf.read_raw_folder(spark, raw_root))
    # One row per source and date of the range at most, here and in ``good``.
    gaps = storage.settled(check_raw_readable(spark, known, from_date, to_date).where(~F.col("file_found")).select(*day))
    missed = [table.join(F.broadcast(gaps), day, "left_semi") for table in pages]
    envelopes = storage.settled(page_envelopes(missed, run_ts))

    name = F.format_string("%s/%s_%s.part-%05d.json", "source", "source", "batch_date", "chunk")
    landed = envelopes.select(name.alias("path"), "source", "body")
    passed = [check(spark, landed, from_date, to_date).where("passed").select(*day) for check in (check_min_records, check_required_keys)]
    good = storage.settled(passed[0].join(passed[1], day))
    for target, how in ((raw_root, "left_semi"), (rejected_root, "left_anti")):
        same = (envelopes["source"] == good["source"]) & (envelopes["batch_date"].cast("date") == good["batch_date"])
        write_envelopes(spark, envelopes.join(F.broadcast(good), same, how), target)

    counts = envelopes.groupBy("source", F.col("batch_date").cast("date").alias("batch_date")).agg(F.sum("record_count").alias("record_count"))
    status = F.when(F.col("record_count").isNull(), "no_records").when(F.col("good"), "filled").otherwise("rejected")
    report = gaps.join(counts, day, "left").join(good.withColumn("good", F.lit(True)), day, "left").select(
        *day, F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"), status.alias("status")
    )
    rebuild_from_raw(spark, files.select("path", "source", "body").unionByName(rawf.read_raw_folder(spark, raw_root)), root, run_ts)
    return report


def daily_refresh(
    spark: SparkSession,
    pages: Sequence[DataFrame],
    root: str,
    batch_date,
    run_ts=None,
    max_records: int = DEFAULT_MAX_RECORDS,
    existing_files: DataFrame | None = None,
) -> DataFrame:
    """The daily run for one date: land its pages, gate them, rebuild Silver, Gold and serving.

    The envelopes are those under ``<root>/raw``; with ``existing_files`` (rows of path,
    source, body) those are used instead, with their envelopes of the date replaced by the
    newly landed ones.
    """
    use_utc(spark)
    run_ts = silver.run_timestamp(run_ts)
    day = str(batch_date)
    day_pages = [table.where(F.col("batch_date") == F.lit(day).cast("date")) for table in pages]
    raw_root = storage.raw_root(root)
    land_payloads(spark, day_pages, raw_root, run_ts, max_records)
    landed = rawf.read_raw_folder(spark, raw_root)
    if existing_files is None:
        files = landed
    else:
        # The day's new envelopes replace the existing ones of the same (source, date).
        set_source, set_day = rawf.envelope_set_key(F.col("path"))
        this_day = landed.where(set_day == F.lit(day).cast("date")).select("path", "source", "body")
        # At most one row per source: a proven size bound for the broadcast.
        replaced = this_day.select(set_source.alias("_src")).distinct()
        kept = existing_files.select("path", "source", "body", set_source.alias("_src"), set_day.alias("_day")).join(
            F.broadcast(replaced.withColumn("_replaced", F.lit(True))), "_src", "left"
        ).where(~(F.coalesce(F.col("_replaced"), F.lit(False)) & (F.col("_day") == F.lit(day).cast("date"))))
        files = kept.select("path", "source", "body").unionByName(this_day)
    report = raw_gate(spark, files, batch_date)
    try:
        raise_if_failed(report, what=f"raw gate for {batch_date}")
    except CheckFailed as e:
        raise JobFailed(str(e)) from e
    return rebuild_from_raw(spark, files, root, run_ts)
