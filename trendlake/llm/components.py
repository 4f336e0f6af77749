"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.llm.words import mix

#: Links that a task holds before it reduces them to one per node.
HELD_LINKS = 1 << 20


def _ranks(nodes: np.ndarray, step: int) -> np.ndarray:
    """A random order of the nodes that all tasks of a round share."""
    return (mix(nodes.view(np.uint64) + np.uint64(step)) >> np.uint64(1)).astype(np.int64)


def joined(a: np.ndarray, b: np.ndarray, step: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Each node of these links, and the node of lowest rank that it is connected to through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.lexsort((nodes, _ranks(nodes, step)))
    place = np.empty(len(nodes), np.int64)
    place[order] = np.arange(len(nodes))
    x, y = place[at[: len(a)]], place[at[len(a) :]]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return nodes[order], nodes[order[root]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node in ``links`` (``a``, ``b``: long).

    In each round every task joins the links of its own partition and keeps one link per node, to
    the node's root there. A node then belongs to its lowest root, and only the links between roots
    of the same node go on to the next round. A node has at most one row per partition, however many
    links it has. Links of a node to itself are passed over.
    """
    links = written(links.where("a <> b").select("a", "b"), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        step = len(steps)

        def join_own(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            a = b = np.zeros(0, np.int64)
            held = 0
            for batch in batches:
                a = np.concatenate([a, batch.column(0).to_numpy()])
                b = np.concatenate([b, batch.column(1).to_numpy()])
                if len(a) > held + HELD_LINKS:
                    a, b = joined(a, b, step)
                    held = len(a)
            if len(a):
                node, root = joined(a, b, step)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array(_ranks(root, step))], ["node", "root", "rank"])

        own = links.mapInArrow(join_own, "node long, root long, rank long")
        best = own.groupBy("node").agg(F.min(F.struct("rank", "root"))["root"].alias("component"), F.collect_set("root").alias("roots"))
        steps.append(written(best, "component-step"))
        links = steps[-1].select(F.explode("roots").alias("a"), F.col("component").alias("b")).where("a <> b")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def followed(later: DataFrame, step: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        return step.join(later, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))

    return written(reduce(followed, reversed(steps[:-1]), steps[-1].select("node", "component")), "components")
