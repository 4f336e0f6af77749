"""Raw records to Silver: parse, clean, deduplicate and flag.

Each source has four steps, applied in this order and each a pure ``DataFrame -> DataFrame``:

1. cast: parse counters, flags and times from text (bad values become NULL, never an error);
2. clean: drop rows without a key, fill defaults, normalise case and white space;
3. deduplicate: keep one row per key, the best by the source's measure;
4. flag: derived counts and the ``is_high_quality`` flag; stamp ``silver_ingested_at``.

Repos and models are unique per (id, batch_date); papers are unique per id over all batches
and keep their newest version. Ties are broken by the record's landing position (latest
``ingested_at``, then file and position), so a rerun on the same input picks the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import (
    distinct_keep_order,
    parse_bool,
    parse_date,
    parse_instant,
    parse_long,
    strip_title_markup,
)
from trendlake.operators.ranking import best_per_key

REPO_COLUMNS = [
    "repo_id", "name", "full_name", "description", "stars", "forks", "watchers", "open_issues",
    "language", "topics", "owner_login", "owner_type", "created_at", "updated_at", "is_fork",
    "license", "size_kb", "topics_count", "batch_date", "is_high_quality", "silver_ingested_at",
]
MODEL_COLUMNS = [
    "model_id", "author", "model_name", "pipeline_tag", "downloads", "likes", "tags",
    "library_name", "created_at", "last_modified", "private", "gated", "clean_tags", "tags_count",
    "batch_date", "is_high_quality", "silver_ingested_at",
]
PAPER_COLUMNS = [
    "paper_id", "title", "summary", "authors", "primary_category", "categories", "published",
    "updated", "doi", "published_ts", "updated_ts", "published_date", "pub_year", "pub_month",
    "pub_quarter", "author_count", "authors_str", "is_cross_disciplinary", "batch_date",
    "is_high_quality", "silver_ingested_at",
]

# Tag prefixes that describe hosting, not the model; matched case-sensitively.
NON_CONTENT_TAG_PREFIXES = ["region:", "deploy:", "base_model:"]

def landing_order() -> list[Column]:
    """Tie-break among equal rows: the latest landed record first."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("file_name").desc_nulls_last(), F.col("seq").desc_nulls_last()]


def run_timestamp(run_ts: str | _dt.datetime | None = None) -> str:
    """The run time as ISO text in UTC; ``None`` means now."""
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(run_ts, _dt.datetime):
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return run_ts.isoformat()
    return str(run_ts)


def run_ts_col(run_ts: str | _dt.datetime | None) -> Column:
    """A timestamp literal of the run time, read as UTC."""
    return parse_instant(F.lit(run_timestamp(run_ts)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# ---------------------------------------------------------------------------------------------
# Repositories


def cast_repos(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            **{c: parse_long(c) for c in ("stars", "forks", "watchers", "open_issues", "size_kb")},
            "is_fork": parse_bool("is_fork"),
            "created_at": parse_instant("created_at"),
            "updated_at": parse_instant("updated_at"),
            "batch_date": parse_date("batch_date"),
        }
    )


def clean_repos(df: DataFrame) -> DataFrame:
    return df.where(F.col("repo_id").isNotNull() & F.col("full_name").isNotNull()).withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("stars", "forks", "watchers", "open_issues", "size_kb")},
            "description": F.coalesce("description", F.lit("")),
            "license": F.coalesce("license", F.lit("Unknown")),
            "topics": F.coalesce("topics", F.array().cast("array<string>")),
            "name": F.trim("name"),
            "full_name": F.trim("full_name"),
            "language": F.lower(F.trim(F.coalesce("language", F.lit("unknown")))),
            "owner_login": F.lower(F.trim("owner_login")),
        }
    )


def dedup_repos(df: DataFrame) -> DataFrame:
    """Most stars per (repo_id, batch_date)."""
    return best_per_key(df, ["repo_id", "batch_date"], [F.col("stars").desc(), *landing_order()])


def flag_repos(df: DataFrame, run_ts=None) -> DataFrame:
    return df.withColumns(
        {
            "topics_count": F.size("topics").cast("int"),
            "is_high_quality": (F.col("language") != F.lit("unknown")) & (F.col("stars") > 0),
            "silver_ingested_at": run_ts_col(run_ts),
        }
    ).select(*REPO_COLUMNS)


def silver_repos(records: DataFrame, run_ts=None) -> DataFrame:
    """Silver repos: one row per (repo_id, batch_date)."""
    return records.transform(cast_repos).transform(clean_repos).transform(dedup_repos).transform(
        lambda d: flag_repos(d, run_ts)
    )


# ---------------------------------------------------------------------------------------------
# Models


def cast_models(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "downloads": parse_long("downloads"),
            "likes": parse_long("likes"),
            "private": parse_bool("private"),
            "created_at": parse_instant("created_at"),
            "last_modified": parse_instant("last_modified"),
            "batch_date": parse_date("batch_date"),
        }
    )


def clean_model_tags(tags: Column) -> Column:
    """Tags without NULL elements and without hosting prefixes."""

    def keep(t: Column) -> Column:
        cond = t.isNotNull()
        for prefix in NON_CONTENT_TAG_PREFIXES:
            cond = cond & ~t.startswith(prefix)
        return cond

    return F.filter(tags, keep)


def clean_models(df: DataFrame) -> DataFrame:
    cleaned = df.where(F.col("model_id").isNotNull()).withColumns(
        {
            "downloads": F.coalesce("downloads", F.lit(0).cast("bigint")),
            "likes": F.coalesce("likes", F.lit(0).cast("bigint")),
            "library_name": F.coalesce("library_name", F.lit("unknown")),
            "author": F.lower(F.trim(F.coalesce("author", F.lit("unknown")))),
            "pipeline_tag": F.lower(F.trim("pipeline_tag")),
            "model_name": F.trim("model_name"),
            "tags": distinct_keep_order(F.col("tags")),
        }
    )
    return cleaned.withColumn("clean_tags", clean_model_tags(F.col("tags")))


def dedup_models(df: DataFrame) -> DataFrame:
    """Most downloads per (model_id, batch_date)."""
    return best_per_key(df, ["model_id", "batch_date"], [F.col("downloads").desc(), *landing_order()])


def flag_models(df: DataFrame, run_ts=None) -> DataFrame:
    return df.withColumns(
        {
            "tags_count": F.size("clean_tags").cast("int"),
            "is_high_quality": F.col("pipeline_tag").isNotNull() & (F.col("downloads") > 100),
            "silver_ingested_at": run_ts_col(run_ts),
        }
    ).select(*MODEL_COLUMNS)


def silver_models(records: DataFrame, run_ts=None) -> DataFrame:
    """Silver models: one row per (model_id, batch_date)."""
    return records.transform(cast_models).transform(clean_models).transform(dedup_models).transform(
        lambda d: flag_models(d, run_ts)
    )


# ---------------------------------------------------------------------------------------------
# Papers


def cast_papers(records: DataFrame) -> DataFrame:
    published_ts = parse_instant("published")
    return records.withColumns(
        {
            "published_ts": published_ts,
            "updated_ts": parse_instant("updated"),
            "batch_date": parse_date("batch_date"),
        }
    ).withColumns(
        {"published_date": utc_date(F.col("published_ts"))}
    ).withColumns(
        {
            "pub_year": F.year("published_date"),
            "pub_month": F.month("published_date"),
            "pub_quarter": F.quarter("published_date"),
        }
    )


def clean_papers(df: DataFrame) -> DataFrame:
    return df.where(F.col("paper_id").isNotNull() & F.col("title").isNotNull()).withColumns(
        {
            "summary": F.coalesce("summary", F.lit("")),
            "doi": F.coalesce("doi", F.lit("")),
            "title": strip_title_markup(F.col("title")),
            "primary_category": F.upper(F.trim("primary_category")),
            "categories": distinct_keep_order(F.col("categories")),
            "author_count": F.when(F.col("authors").isNotNull(), F.size("authors")).otherwise(F.lit(0)).cast("int"),
            "authors_str": F.concat_ws(", ", "authors"),
        }
    ).withColumn("is_cross_disciplinary", F.size("categories") > 1)


def paper_version_order() -> list[Column]:
    """Newest paper version first: latest updated_ts (NULL last), then latest batch date."""
    return [F.col("updated_ts").desc_nulls_last(), F.col("batch_date").desc_nulls_last(), *landing_order()]


def dedup_papers(df: DataFrame) -> DataFrame:
    """Newest version per paper_id over all batches: latest updated_ts (NULL last), latest batch."""
    return best_per_key(df, ["paper_id"], paper_version_order())


def flag_papers(df: DataFrame, run_ts=None) -> DataFrame:
    return df.withColumns(
        {
            "is_high_quality": (F.length("title") > 10)
            & F.col("pub_year").isNotNull()
            & (F.col("author_count") > 0),
            "silver_ingested_at": run_ts_col(run_ts),
        }
    ).select(*PAPER_COLUMNS)


def prepare_papers(records: DataFrame) -> DataFrame:
    """Cast and clean paper records without deduplicating them."""
    return records.transform(cast_papers).transform(clean_papers)


def silver_papers(records: DataFrame, run_ts=None) -> DataFrame:
    """Silver papers: one row per paper_id across all batches."""
    return prepare_papers(records).transform(dedup_papers).transform(lambda d: flag_papers(d, run_ts))


def papers_as_of(records: DataFrame, as_of, run_ts=None) -> DataFrame:
    """Silver papers as they stood at ``as_of``: built from the records dated on or before it."""
    day = F.lit(str(as_of)).cast("date")
    return silver_papers(records.where(parse_date("batch_date") <= day), run_ts)
