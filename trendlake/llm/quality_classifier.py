"""A smooth quality score: kernel ridge regression on document statistics, then calibration.

Random Fourier features make the inner products of a Gaussian kernel explicit, so that a kernel
model is fitted like a linear one: each partition sums its part of the normal equations, and the
driver adds these fixed-size parts and solves them. Isotonic regression on rows that the ridge fit
has not seen turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.llm.text_stats import ratios, text_stats
from trendlake.llm.training import held_out, training_rows

FEATURES = 192
#: Width of the Gaussian kernel in standard deviations of the statistics.
KERNEL_WIDTH = 2.5
RIDGE = 1e-3
FIT_PARTITIONS = 8
ACCEPT = 0.3


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    values: np.ndarray  # ridge values between which the calibrated score is a straight line
    scores: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = fourier(x, self.center, self.spread) @ self.weights
        return np.clip(np.interp(raw, self.values, self.scores), 0.0, 1.0)


def fourier(x: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    draw = np.random.Generator(np.random.PCG64(11))
    directions = draw.standard_normal((x.shape[1], FEATURES)) / KERNEL_WIDTH
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    z = np.clip((x - center) / spread, -6, 6)
    waves = np.cos(z @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(x), 1))])


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names]).astype(float)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nondecreasing steps closest to ``y`` in order of ``x``, by pooling violators.

    Returns both ends of each step and its height twice, to be joined by straight lines.
    """
    values, group = np.unique(x, return_inverse=True)
    blocks: list[tuple[float, float, float, float]] = []  # lowest and highest x, sum of y, rows
    for at, total, rows in zip(values, np.bincount(group, y), np.bincount(group)):
        low = at
        while blocks and blocks[-1][2] * rows >= total * blocks[-1][3]:
            low, _, more, n = blocks.pop()
            total, rows = total + more, rows + n
        blocks.append((low, at, total, rows))
    found = np.array(blocks)
    # One more row of each label keeps small blocks off 0 and 1.
    heights = np.maximum.accumulate((found[:, 2] + y.mean()) / (found[:, 3] + 1))
    return found[:, :2].ravel(), np.repeat(heights, 2)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits the model on statistics of labelled documents; None without both labels."""
    names = list(ratios())
    rows = written(
        stats.join(F.broadcast(training_rows(labels, "quality")), "doc_id")
        .select(*[c.cast("double").alias(n) for n, c in ratios().items()], "label", (F.xxhash64("doc_id") % 4 == 0).alias("calibrates"))
        .repartition(FIT_PARTITIONS),
        "quality-training",
    )
    moments = rows.agg(
        F.count_if(F.col("label") == 0).alias("bad"), F.count_if(F.col("label") == 1).alias("good"),
        *[F.avg(n).alias(f"avg_{n}") for n in names], *[F.stddev_pop(n).alias(f"dev_{n}") for n in names],
    ).first()
    if not moments["bad"] or not moments["good"]:
        return None
    center = np.array([moments[f"avg_{n}"] for n in names])
    spread = np.maximum([moments[f"dev_{n}"] for n in names], 1e-6)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            f = fourier(_matrix(batch, names), center, spread)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            total += f.T @ np.column_stack([f, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = rows.where(~F.col("calibrates")).select(*names, "label").coalesce(FIT_PARTITIONS).mapInArrow(equations, "part binary").collect()
    total = sum((np.frombuffer(p["part"]).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    left = total[:, :-1] + RIDGE * max(total[-1, -2], 1.0) / FEATURES * np.eye(FEATURES + 1)
    weights = np.linalg.solve(left, total[:, -1])

    check = rows.where("calibrates").toPandas()
    if check["label"].nunique() < 2:
        check = rows.toPandas()
    values, scores = isotonic(fourier(check[names].to_numpy(), center, spread) @ weights, check["label"].to_numpy(float))
    return QualityModel(center, spread, weights, values, scores)


def quality_scores(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Probability that a document is good, for every row of ``docs``.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if the score is 0.3 or more), and the columns ``keep`` of ``docs``.
    Null and empty texts are scored from their zero counts; repeated rows get equal scores.
    Without labels of both kinds every score is 0.5.
    """
    stats = written(text_stats(docs, *keep), "text-stats")
    model = fit_quality(stats, labels)
    scored = stats.select("doc_id", *keep, *[c.cast("double").alias(n) for n, c in ratios().items()])
    names = list(ratios())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_matrix(batch, names)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[: 1 + len(keep)], pa.array(values)], ["doc_id", *keep, "score"])

    return scored.mapInArrow(score, scored.select("doc_id", *keep).schema.add("score", "double")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"), *keep
    )
