"""How repositories change: dated versions of their metadata, and moves between languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Columns of Silver repos that make up a version.
VERSIONED = ["full_name", "owner_login", "language", "license"]


def _by_date() -> WindowSpec:
    return Window.partitionBy("repo_id").orderBy("batch_date")


def repo_history(silver_repos: DataFrame) -> DataFrame:
    """One row per version of a repository: an unbroken run of days with the same name, owner, language and license.

    A version is valid from its first day to the first day of the next one; the last one is current. A return
    to earlier values is a new version.
    """
    by_date = _by_date()
    changed = F.lag(F.struct(F.lit(1))).over(by_date).isNull()
    for column in VERSIONED:
        changed |= ~F.col(column).eqNullSafe(F.lag(column).over(by_date))
    firsts = silver_repos.select("repo_id", "batch_date", *VERSIONED).withColumn("changed", changed).where("changed")
    return firsts.select(
        "repo_id",
        F.row_number().over(by_date).alias("version"),
        "full_name",
        F.col("owner_login").alias("owner"),
        "language",
        "license",
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(by_date).alias("valid_to"),
        F.lead("batch_date").over(by_date).isNull().alias("is_current"),
    )


def repo_language_migration(silver_repos: DataFrame) -> DataFrame:
    """The days on which a repository's language differs from that of its closest earlier day."""
    by_date = _by_date()
    compared = silver_repos.select(
        "repo_id",
        "batch_date",
        F.lag("batch_date").over(by_date).alias("previous_date"),
        "full_name",
        F.lag("language").over(by_date).alias("old_language"),
        F.col("language").alias("new_language"),
    )
    return compared.where("old_language <> new_language")
