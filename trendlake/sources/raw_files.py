"""Reading landed envelope files.

An envelope is one JSON document per file: ``source``, ``batch_date``, ``record_count``,
``ingested_at`` and ``records[]``. The files are taken as rows of text (``path``, ``body``) —
either the ``raw_files`` table or ``spark.read.text(..., wholetext=True)`` over the raw folder —
so that a file that does not parse is reported instead of failing the read, and so that a
record keeps its own JSON text. The validation checks need that text: a typed read cannot tell
an absent key from one holding null.

The envelope is parsed with ``from_json`` against a declared schema in which ``records`` is
kept as text, then split into one JSON string per record. Each record is parsed on its own as a
``variant``, which is small, so no single value grows with the size of a file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import parse_date
from trendlake.sources.json_body import is_one_value
from trendlake.sources.records import MODEL_FIELDS, PAPER_FIELDS, REPO_FIELDS

_ENVELOPE_SCHEMA = (
    "source string, batch_date string, record_count string, ingested_at string, "
    "records string, _corrupt string"
)

# The key that identifies a record of each source.
ID_KEY = {"github": "repo_id", "huggingface": "model_id", "arxiv": "paper_id"}

# A path of an envelope file: <source>/<source>_<YYYY-MM-DD>.json, or a chunk of that day named
# <source>/<source>_<YYYY-MM-DD>.<anything>.json.
_ENVELOPE_PATH = r"^([^/]+)/\1_([0-9]{4}-[0-9]{2}-[0-9]{2})\.(.*\.)?json$"


def read_raw_folder(spark: SparkSession, raw_root: str) -> DataFrame:
    """Envelope files under a raw folder as ``(path, source, body)`` rows, path relative to it.

    Only ``<source>/<file>.json`` is read; folders starting with ``_`` (staging, superseded
    envelopes) are hidden from Spark's file listing. A folder that does not exist yet reads as
    no files.
    """
    root = raw_root.rstrip("/")
    try:
        files = spark.read.option("wholetext", True).text(f"{root}/*/*.json")
    except AnalysisException:
        return spark.createDataFrame([], "path string, source string, body string")
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, r"([^/]+/[^/]+\.json)$", 1)
    return files.select(rel.alias("path"), F.regexp_extract(rel, r"^([^/]+)/", 1).alias("source"), F.col("value").alias("body"))


def envelope_set_key(path: Column) -> tuple[Column, Column]:
    """The (source, date) an envelope path belongs to, NULLs when it is not an envelope path."""
    src = F.regexp_extract(path, _ENVELOPE_PATH, 1)
    day = F.regexp_extract(path, _ENVELOPE_PATH, 2)
    matched = path.rlike(_ENVELOPE_PATH)
    return F.when(matched, src), F.when(matched, day.try_cast("date"))


def parse_envelopes(files: DataFrame) -> DataFrame:
    """One row per file with the parsed envelope.

    Adds ``readable`` (the body is one JSON object), the stated envelope fields, and
    ``record_texts`` (each element of ``records`` as JSON text; NULL when absent or not a list).
    """
    env = F.from_json(F.col("body"), _ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = files.withColumn("_env", env)
    readable = is_one_value(F.col("body"), "{")
    records = F.from_json(F.col("_env.records"), "array<string>")
    return parsed.select(
        "*",
        readable.alias("readable"),
        F.when(readable, F.col("_env.source")).alias("env_source"),
        F.when(readable, F.col("_env.batch_date")).alias("env_batch_date"),
        F.when(readable, F.col("_env.record_count").try_cast("bigint")).alias("env_record_count"),
        F.when(readable, F.col("_env.ingested_at")).alias("env_ingested_at"),
        F.when(readable, records).alias("record_texts"),
    ).drop("_env")


def envelope_records(files: DataFrame) -> DataFrame:
    """One row per record of every readable envelope: file fields, ``seq`` and the record JSON.

    ``record`` is the record parsed as a variant; ``record_text`` its JSON text.
    """
    env = parse_envelopes(files).where(F.col("readable"))
    return env.select(
        "path",
        "env_source",
        "env_batch_date",
        "env_record_count",
        "env_ingested_at",
        F.posexplode("record_texts").alias("seq", "record_text"),
    ).withColumn("record", F.try_parse_json("record_text"))


def raw_scan(files: DataFrame) -> DataFrame:
    """Records of every envelope file that parses, with the envelope fields and the record id."""
    recs = envelope_records(files)
    id_text = F.coalesce(
        *[
            F.when(F.col("env_source") == F.lit(src), F.try_variant_get("record", f"$.{key}", "string"))
            for src, key in ID_KEY.items()
        ]
    )
    return recs.select(
        "path",
        F.col("env_source").alias("source"),
        parse_date(F.col("env_batch_date")).alias("batch_date"),
        F.col("env_record_count").alias("record_count"),
        F.col("env_ingested_at").alias("ingested_at"),
        F.col("seq").cast("int").alias("seq"),
        id_text.alias("record_id"),
    )


def _fields(record_text: Column, fields_ddl: str) -> list[Column]:
    """Record fields as written: numbers and booleans as their text, lists as lists of text."""
    names = [item.split(" ", 1) for item in fields_ddl.split(", ")]
    as_text = ", ".join(f"{name} {kind if kind.startswith('array') else 'string'}" for name, kind in names)
    record = F.from_json(record_text, as_text)
    return [(record[name].try_cast("bigint") if kind == "bigint" else record[name]).alias(name) for name, kind in names]


_FIELDS_OF_SOURCE = {"github": REPO_FIELDS, "huggingface": MODEL_FIELDS, "arxiv": PAPER_FIELDS}


STAGED_COLUMNS = ["path", "env_source", "env_batch_date", "env_record_count", "env_ingested_at", "seq", "record_text"]


def staged_envelope_records(files: DataFrame) -> DataFrame:
    """The records of every readable envelope as JSON text with their envelope fields.

    Writing this once lets a rebuild parse each file a single time, however many sources read it.
    """
    return envelope_records(files).select(*STAGED_COLUMNS)


def record_rows(files: DataFrame, source: str, staged: DataFrame | None = None) -> DataFrame:
    """The records of one source's envelopes shaped as its record table.

    Columns are those of ``repo_records``, ``model_records`` or ``paper_records``: the envelope
    path as ``file_name``, the stated batch date and time, ``seq`` and the record fields, with
    JSON numbers and booleans taken as their text and absent keys NULL. With ``staged`` (the
    output of ``staged_envelope_records``) the files are not parsed again.
    """
    recs = envelope_records(files) if staged is None else staged
    recs = recs.where(F.col("env_source") == F.lit(source))
    return recs.select(
        F.col("path").alias("file_name"),
        F.col("env_batch_date").alias("batch_date"),
        F.col("env_ingested_at").alias("ingested_at"),
        F.col("env_record_count").alias("record_count"),
        F.col("seq").cast("int").alias("seq"),
        *_fields(F.col("record_text"), _FIELDS_OF_SOURCE[source]),
    )
