"""Phases of steady growth in a repository's star history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parse_date, parse_long


def split_phases(days: np.ndarray, gains: np.ndarray) -> list[int]:
    """Where the phases of a history begin, given the days and the stars gained in each of its intervals.

    The cost of a phase is the sum, over its intervals, of days times the squared distance between the interval's
    pace and the phase's. Every phase after the first costs as much again as chance would explain: twice the
    variance between neighbouring intervals times the logarithm of their number. The cheapest split is
    built up interval by interval; at equal cost the one with fewer phases counts.
    """
    n = len(days)
    pace = gains / days
    noise = np.mean(np.diff(pace) ** 2 / (1 / days[1:] + 1 / days[:-1])) if n > 1 else 0.0
    # Paces are taken from their mean, which changes no cost and keeps rounding small.
    off = pace - gains.sum() / days.sum()
    time, gain, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (days, days * off, days * off**2))
    penalty, equal = 2 * noise * np.log(n), 1e-9 * square[-1]
    cost, phases, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(1, n + 1):
        own = square[end] - square[:end] - (gain[end] - gain[:end]) ** 2 / (time[end] - time[:end])
        total = cost[:end] + np.maximum(own, 0) + penalty
        cheapest = np.flatnonzero(total <= total.min() + equal)
        begin[end] = cheapest[np.argmin(phases[cheapest])]
        cost[end], phases[end] = total[begin[end]], phases[begin[end]] + 1
    begins = [int(begin[n])]
    while begins[-1]:
        begins.append(int(begin[begins[-1]]))
    return begins[::-1]


def star_growth_phases(records: DataFrame) -> DataFrame:
    """One row per phase of a repository: ``start_date``, ``end_date``, ``stars_gained`` and ``stars_per_day``.

    A day counts with the highest readable number of stars; each phase begins on the date on which the one before it
    ended. Repositories seen on one date only have no phases. A history has at most one element per date.
    """
    by_day = records.where(F.col("repo_id").isNotNull()).groupBy("repo_id", parse_date("batch_date").alias("day")).agg(F.max(parse_long("stars")).alias("stars"))
    known = by_day.where("day IS NOT NULL AND stars IS NOT NULL")
    histories = known.groupBy("repo_id").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "stars"))).alias("history"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for repo_id, days, stars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                begins = split_phases(np.diff(days).astype(float), np.diff(np.array(stars, float)))
                rows += [(repo_id, i, days[a], days[b], stars[b] - stars[a]) for i, (a, b) in enumerate(zip(begins, [*begins[1:], len(days) - 1]), 1)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    names, types = ["repo_id", "phase", "start_day", "end_day", "stars_gained"], [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    found = histories.where(F.size("history") > 1).select("repo_id", "history.day", "history.stars").mapInArrow(
        split, "repo_id long, phase int, start_day int, end_day int, stars_gained long"
    )
    return found.select(
        "repo_id", "phase", F.date_from_unix_date("start_day").alias("start_date"), F.date_from_unix_date("end_day").alias("end_date"),
        "stars_gained", (F.col("stars_gained") / (F.col("end_day") - F.col("start_day"))).alias("stars_per_day"),
    )
