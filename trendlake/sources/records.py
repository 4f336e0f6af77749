"""Declared schemas and readers of the landed record tables.

A record table holds one row per element of the ``records`` array of a daily envelope, with the
envelope's fields alongside: ``file_name``, ``batch_date``, ``ingested_at``, ``record_count``
and ``seq`` (the position in ``records``). Scalars are kept as text; the Silver jobs parse them.
Reading with a declared schema (instead of inferring one) keeps a field that is absent from every
file from failing the job, and lets Parquet prune the columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = "file_name string, batch_date string, ingested_at string, record_count bigint, seq int"

REPO_FIELDS = (
    "repo_id bigint, name string, full_name string, description string, stars string, "
    "forks string, watchers string, open_issues string, language string, topics array<string>, "
    "owner_login string, owner_type string, created_at string, updated_at string, "
    "pushed_at string, size_kb string, is_fork string, license string, html_url string"
)
MODEL_FIELDS = (
    "model_id string, author string, model_name string, pipeline_tag string, downloads string, "
    "likes string, tags array<string>, library_name string, created_at string, "
    "last_modified string, private string, gated string"
)
PAPER_FIELDS = (
    "paper_id string, title string, summary string, authors array<string>, "
    "primary_category string, categories array<string>, published string, updated string, "
    "doi string, pdf_url string, comment string"
)

REPO_RECORDS = f"{ENVELOPE_COLUMNS}, {REPO_FIELDS}"
MODEL_RECORDS = f"{ENVELOPE_COLUMNS}, {MODEL_FIELDS}"
PAPER_RECORDS = f"{ENVELOPE_COLUMNS}, {PAPER_FIELDS}"

RECORD_SCHEMAS = {
    "repo_records": REPO_RECORDS,
    "model_records": MODEL_RECORDS,
    "paper_records": PAPER_RECORDS,
}

# The source name each record table is landed under.
SOURCE_OF_TABLE = {"repo_records": "github", "model_records": "huggingface", "paper_records": "arxiv"}
TABLE_OF_SOURCE = {v: k for k, v in SOURCE_OF_TABLE.items()}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads an input read as fewer partitions than the cluster has cores.

    Parquet splits by row group, so a table written as one large row group is read by a single
    task and every step up to the first shuffle would run on one core. Such an input is
    redistributed round-robin; a large table (many files or row groups) is left as it is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One record table, read with its declared schema."""
    return spark.read.schema(RECORD_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_repo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, "repo_records")


def read_watched_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of further repositories, whose metadata is followed; shaped like the repo records."""
    return spark.read.schema(REPO_RECORDS).parquet(table_path(tables_dir, "watched_repos"))


def read_model_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, "model_records")


def read_paper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, "paper_records")


API_PAGES = (
    "source string, batch_date date, request_seq int, request_label string, page int, "
    "fetched_at timestamp, body string"
)
RAW_FILES = "path string, source string, body string"


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API response pages, one row per page."""
    return spark.read.schema(API_PAGES).parquet(table_path(tables_dir, "api_pages"))


def read_daily_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API response pages of whole days, shaped like those of ``read_api_pages``."""
    pages = spark.read.parquet(table_path(tables_dir, "daily_pages"))
    return pages.select(*[F.col(f.name).cast("bigint" if f.name == "request_seq" else f.dataType).alias(f.name) for f in read_api_pages(spark, tables_dir).schema])


def read_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope files as written, one row per file: path, source and the file text.

    Each row is a whole file whose JSON is parsed in the task that holds it, so a table read as
    fewer partitions than cores is spread first (see ``spread``).
    """
    return spread(spark.read.schema(RAW_FILES).parquet(table_path(tables_dir, "raw_files")))
