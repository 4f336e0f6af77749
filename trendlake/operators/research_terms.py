"""Which terms papers use, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import parse_instant, strip_title_markup
from trendlake.operators.silver import utc_date

#: Unbroken runs of letters, combining marks and decimal digits of any script.
TERM = r"([\p{L}\p{M}\p{Nd}]+)"


def terms(text: Column, shortest: int = 3) -> Column:
    """The different lower-cased terms of at least ``shortest`` characters in a text."""
    found = F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(1)), F.lower)
    return F.array_distinct(F.filter(found, lambda t: F.char_length(t) >= shortest))


def research_term_trends(records: DataFrame) -> DataFrame:
    """The share of each month's papers that use a term, against the calendar month before.

    A paper belongs to the month of its earliest readable publication time and uses the terms of every title and
    summary it was ever recorded with. ``previous_share`` is 0 where no paper used the term in the month
    before, and NULL where that month has no papers.
    """
    papers = (
        records.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(
            F.trunc(utc_date(F.min(parse_instant("published"))), "month").alias("pub_month"),
            F.collect_set(strip_title_markup(F.col("title"))).alias("titles"),
            F.collect_set("summary").alias("summaries"),
        )
        .where(F.col("pub_month").isNotNull())
        .select("pub_month", terms(F.array_join(F.concat("titles", "summaries"), " ")).alias("terms"))
    )
    # Without terms a paper still counts for its month, under a NULL term.
    used = papers.select("pub_month", F.explode(F.concat("terms", F.array(F.lit(None).cast("string")))).alias("term")).groupBy("pub_month", "term").agg(F.count("*").alias("paper_count"))
    months = used.where(F.col("term").isNull()).select("pub_month", F.col("paper_count").alias("month_papers"))
    before = months.select(F.add_months("pub_month", 1).alias("pub_month"), F.col("month_papers").alias("previous_papers"))
    counted = used.where(F.col("term").isNotNull()).join(months.join(before, "pub_month", "left"), "pub_month")

    by_month = Window.partitionBy("term").orderBy("pub_month")
    follows = F.lag("pub_month").over(by_month) == F.add_months("pub_month", -1)
    previous = F.when(follows, F.lag("paper_count").over(by_month)).otherwise(0)
    shares = counted.select(
        "pub_month", "term", "paper_count",
        (F.col("paper_count") / F.col("month_papers")).alias("share"),
        (previous / F.col("previous_papers")).alias("previous_share"),
    )
    return shares.withColumn("share_change", F.col("share") - F.col("previous_share"))
