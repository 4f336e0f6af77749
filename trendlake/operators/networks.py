"""Questions about networks: how central authors are, and which models descend from which."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.silver import silver_models
from trendlake.sources.storage import settled

#: Share of a score that goes on to linked authors.
DAMPING = 0.85
#: Iteration ends when no score changes by more than this share.
SETTLED = 1e-4

BASE_PREFIX = "base_model:"


def author_centrality(records: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of paper authors, linked to co-authors with the number of shared papers as weight.

    What an author passes on to co-authors is added up per paper and handed back to all of the paper's
    authors, less their own part; so a paper with hundreds of authors costs as many rows as it has
    authors, not pairs. Since links are mutual, steps may overshoot (Chebyshev iteration), which takes
    about a third of the plain number. Authors without links pass their score evenly to all, as
    everybody does with the rest; both only scale the result, which is divided by its sum at the end.
    """
    papers = records.where(F.col("paper_id").isNotNull()).select("paper_id", F.explode("authors").alias("author"))
    named = settled(papers.where(F.col("author").isNotNull()).distinct())
    # Numbers stand for papers and authors, since every step sends them all around.
    paper_ids = settled(named.select("paper_id").distinct().withColumn("paper", F.monotonically_increasing_id()))
    names = settled(named.select("author").distinct().withColumn("id", F.monotonically_increasing_id()))
    members = settled(named.join(paper_ids, "paper_id").join(names, "author").select(F.col("paper").alias("paper_id"), F.col("id").alias("author")))

    sizes = members.groupBy("paper_id").agg((F.count("*") - 1).alias("others"))
    links = members.join(sizes, "paper_id").groupBy("author").agg(F.count("*").alias("paper_count"), F.sum("others").alias("links"))
    # Papers by the same people link them once; pairs are made for these counts only.
    teams = members.groupBy("paper_id").agg(F.sort_array(F.collect_list("author")).alias("team")).select("team").distinct()
    pairs = teams.where(F.size("team") > 1).select("team", F.explode("team").alias("author")).select("author", F.explode("team").alias("other"))
    coauthors = pairs.where("author <> other").distinct().groupBy("author").agg(F.count("*").alias("coauthor_count"))

    given = F.when(F.col("links") > 0, F.col("score") / F.col("links")).otherwise(0.0)
    state = settled(links.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)}))
    overshoot, change = 1.0, math.inf
    while change > SETTLED:
        totals = members.join(state.select("author", given.alias("given")), "author").groupBy("paper_id").agg(F.sum("given").alias("total"))
        received = members.join(totals, "paper_id").groupBy("author").agg(F.sum("total").alias("received"))
        plain = 1 + damping * (F.col("received") - F.col("paper_count") * given)
        stepped = F.col("previous") + overshoot * (plain - F.col("previous"))
        state = settled(state.join(received, "author").select("author", "paper_count", "links", stepped.alias("score"), F.col("score").alias("previous")))
        change = state.agg(F.max(F.abs(F.col("score") / F.col("previous") - 1))).first()[0] or 0.0
        overshoot = 1 / (1 - damping**2 / (2 if overshoot == 1.0 else 4 / overshoot))

    total = state.agg(F.sum("score").alias("total"))  # one row
    scored = state.join(coauthors, "author", "left").withColumnRenamed("author", "id").join(names, "id").crossJoin(F.broadcast(total))
    return scored.select("author", "paper_count", F.coalesce("coauthor_count", F.lit(0)).cast("long").alias("coauthor_count"), (F.col("score") / F.col("total")).alias("score"))


def _descent(links: DataFrame) -> DataFrame:
    """``base``, ``model`` and the fewest ``steps`` between them, for every model that leads to a base.

    Paths grow by doubling: every round joins the pairs exactly as far apart as the last round reached with
    all known pairs. So a chain of a thousand models takes ten rounds, and circles end by themselves.
    """
    known, reach = settled(links.withColumn("steps", F.lit(1))), 1
    while True:
        farthest = known.where(F.col("steps") == reach).select("base", F.col("model").alias("between"))
        if farthest.isEmpty():
            return known
        onward = known.select(F.col("base").alias("between"), "model", (F.col("steps") + reach).alias("steps"))
        longer = farthest.join(onward, "between").where("base <> model").select("base", "model", "steps")
        known, reach = settled(known.unionByName(longer).groupBy("base", "model").agg(F.min("steps").alias("steps"))), 2 * reach


def model_lineage(records: DataFrame) -> DataFrame:
    """For every base model, the models derived from it directly or over several steps, and their downloads.

    A model names its bases in tags that begin with ``base_model:``. Downloads are those of a model's newest
    Silver row; a base without records has none of its own.
    """
    named = records.where(F.col("model_id").isNotNull()).select(F.col("model_id").alias("model"), F.explode("tags").alias("tag"))
    bases = named.where(F.col("tag").startswith(BASE_PREFIX)).select(F.expr(f"substring(tag, {len(BASE_PREFIX) + 1})").alias("base"), "model")
    derived = _descent(bases.where("base <> '' AND base <> model").distinct())

    newest = silver_models(records).groupBy("model_id").agg(F.max_by("downloads", "batch_date").alias("downloads"))
    totals = derived.join(newest.withColumnRenamed("model_id", "model"), "model").groupBy("base").agg(
        F.count_if(F.col("steps") == 1).alias("direct_models"), F.count("*").alias("derived_models"),
        F.sum("downloads").alias("derived_downloads"), F.max("steps").alias("generations"),
    )
    own = newest.select(F.col("model_id").alias("base"), F.col("downloads").alias("own_downloads"))
    return totals.join(own, "base", "left").select(
        F.col("base").alias("base_model_id"), "own_downloads", "direct_models", "derived_models", "derived_downloads", "generations"
    )
