"""Flatten landed API response pages into records, and keep each entity's first sighting.

A page is one row (``source``, ``batch_date``, ``request_seq``, ``request_label``, ``page``,
``body``). Its body is split into one JSON string per item with ``from_json`` and every item is
parsed on its own as a ``variant``. The variant keeps the difference between an absent key and
a key holding null, which the defaults below depend on: an absent counter is 0, a null one NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.ranking import best_per_key
from trendlake.sources.json_body import is_one_value

PAGE_COLUMNS = ["batch_date", "request_seq", "page"]


def _has(key: str) -> Column:
    """The item has ``key`` (holding any value, null included)."""
    return F.try_variant_get("item", f"$.{key}", "variant").isNotNull()


def _get(key: str, typ: str = "string") -> Column:
    return F.try_variant_get("item", f"$.{key}", typ)


def _or_default(key: str, typ: str, default: Column) -> Column:
    """The key's value, or ``default`` when the key is absent (a null value stays NULL)."""
    return F.when(_has(key), _get(key, typ)).otherwise(default)


def _items(pages: DataFrame, source: str, object_body: bool) -> DataFrame:
    """Items of the pages of one source, with the page columns and 0-based ``pos``."""
    body = F.col("body")
    if object_body:
        env = F.from_json(body, "items string, _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
        valid = is_one_value(body, "{")
        items = F.from_json(env["items"], "array<string>")
    else:
        valid = is_one_value(body, "[")
        items = F.from_json(body, "array<string>")
    return (
        pages.where(F.col("source") == F.lit(source))
        .select(*PAGE_COLUMNS, "request_label", F.when(valid, items).alias("_items"))
        .select(*PAGE_COLUMNS, "request_label", F.posexplode("_items").alias("pos", "_text"))
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("item", F.try_parse_json("_text"))
    )


def normalize_repo_pages(pages: DataFrame) -> DataFrame:
    """Repository search pages to one flat repository record per item."""
    zero = F.lit(0).cast("bigint")
    owner = F.try_variant_get("item", "$.owner", "variant")
    owner_present = owner.isNotNull() & ~F.is_variant_null(owner)
    license_ = F.try_variant_get("item", "$.license", "variant")
    return _items(pages, "github", object_body=True).select(
        *PAGE_COLUMNS[:2],
        "request_label",
        "page",
        "pos",
        _get("id", "bigint").alias("repo_id"),
        _get("name").alias("name"),
        _get("full_name").alias("full_name"),
        _get("description").alias("description"),
        _or_default("stargazers_count", "bigint", zero).alias("stars"),
        _or_default("forks_count", "bigint", zero).alias("forks"),
        _or_default("watchers_count", "bigint", zero).alias("watchers"),
        _or_default("open_issues_count", "bigint", zero).alias("open_issues"),
        _get("language").alias("language"),
        _or_default("topics", "array<string>", F.array().cast("array<string>")).alias("topics"),
        F.when(owner_present, F.try_variant_get(owner, "$.login", "string")).alias("owner_login"),
        F.when(owner_present, F.try_variant_get(owner, "$.type", "string")).alias("owner_type"),
        _get("created_at").alias("created_at"),
        _get("updated_at").alias("updated_at"),
        _get("pushed_at").alias("pushed_at"),
        _or_default("size", "bigint", zero).alias("size_kb"),
        _or_default("fork", "boolean", F.lit(False)).alias("is_fork"),
        F.try_variant_get(license_, "$.spdx_id", "string").alias("license"),
        _get("html_url").alias("html_url"),
    )


def normalize_model_pages(pages: DataFrame) -> DataFrame:
    """Model listing pages to one flat model record per element; the task is the one requested."""
    model_id_given = _get("modelId")
    model_id = F.coalesce(
        F.when(model_id_given != F.lit(""), model_id_given), _get("id"), F.lit("")
    )
    zero = F.lit(0).cast("bigint")
    gated = F.try_variant_get("item", "$.gated", "variant")
    items = _items(pages, "huggingface", object_body=False).withColumn("model_id", model_id)
    has_slash = F.col("model_id").contains("/")
    return items.select(
        *PAGE_COLUMNS,
        "pos",
        "model_id",
        F.when(has_slash, F.substring_index("model_id", "/", 1)).otherwise(F.col("model_id")).alias("author"),
        F.when(has_slash, F.substring_index("model_id", "/", -1)).otherwise(F.col("model_id")).alias("model_name"),
        F.col("request_label").alias("pipeline_tag"),
        _or_default("downloads", "bigint", zero).alias("downloads"),
        _or_default("likes", "bigint", zero).alias("likes"),
        _or_default("tags", "array<string>", F.array().cast("array<string>")).alias("tags"),
        _get("library_name").alias("library_name"),
        _get("createdAt").alias("created_at"),
        _get("lastModified").alias("last_modified"),
        _or_default("private", "boolean", F.lit(False)).alias("private"),
        F.when(gated.isNull(), F.lit("false")).otherwise(F.try_variant_get(gated, "$", "string")).alias("gated"),
    )


def normalize_paper_pages(pages: DataFrame, summary_chars: int = 500) -> DataFrame:
    """Paper listing pages to one flat paper record per element; the category is the one requested."""
    summary = F.substring(_get("summary"), 1, summary_chars)
    authors = F.transform(
        F.try_variant_get("item", "$.authors", "array<variant>"),
        lambda a: F.try_variant_get(a, "$.name", "string"),
    )
    return _items(pages, "arxiv", object_body=False).select(
        *PAGE_COLUMNS,
        "pos",
        _get("entry_id").alias("paper_id"),
        _get("title").alias("title"),
        F.when(summary != F.lit(""), summary).alias("summary"),
        authors.alias("authors"),
        F.col("request_label").alias("primary_category"),
        _get("categories", "array<string>").alias("categories"),
        _get("published").alias("published"),
        _get("updated").alias("updated"),
        _get("doi").alias("doi"),
        _get("pdf_url").alias("pdf_url"),
        _get("comment").alias("comment"),
    )


# Entity id of each source's records, as text.
def entity_id(source: str) -> Column:
    return {"github": F.col("repo_id").cast("string"), "huggingface": F.col("model_id"), "arxiv": F.col("paper_id")}[source]


def sighting_order() -> list[Column]:
    """Request number, then page, then position in the page."""
    return [F.col("request_seq").asc(), F.col("page").asc(), F.col("pos").asc()]


def normalized_pages(pages: DataFrame) -> dict[str, DataFrame]:
    """The normalised records of each source, keyed by source name."""
    return {
        "github": normalize_repo_pages(pages),
        "huggingface": normalize_model_pages(pages),
        "arxiv": normalize_paper_pages(pages),
    }


def first_sightings(tables: Sequence[DataFrame], source: str) -> DataFrame:
    """Only the first sighting of each entity within a day, in request, page, position order.

    The records may come from several page tables; at the same place in the order the earlier table counts.
    """
    placed = [t.withColumns({"_id": entity_id(source), "_table": F.lit(i)}) for i, t in enumerate(tables)]
    order = [*sighting_order(), F.col("_table").asc()]
    return best_per_key(reduce(DataFrame.unionByName, placed), ["batch_date", "_id"], order).drop("_id", "_table")


def first_seen_dedup(pages: DataFrame) -> DataFrame:
    """One row per (source, batch_date, id): where each entity was first seen that day."""
    parts = []
    for source, recs in normalized_pages(pages).items():
        label = recs.columns
        request_label = F.col("request_label") if "request_label" in label else None
        if request_label is None:
            # The task or category asked for is the record's own pipeline_tag / primary_category.
            request_label = F.col("pipeline_tag") if source == "huggingface" else F.col("primary_category")
        parts.append(
            recs.select(
                F.lit(source).alias("source"),
                "batch_date",
                entity_id(source).alias("id"),
                "request_seq",
                "page",
                "pos",
                request_label.alias("request_label"),
            )
        )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return best_per_key(union, ["source", "batch_date", "id"], sighting_order())
