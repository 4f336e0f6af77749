"""Stretches of text that repeat themselves: every run of three or more periods, and the text without them.

A suffix automaton takes the words one by one. Its states form a tree (each state below its longest
proper suffix class), and all states on the path from a new word's state to the root now occur last at
this word. The tree is kept as preferred paths of states with the same last occurrence, each a splay
tree, so one access recolours the whole path and meets each earlier end once. Where the distance to
an earlier end is no longer than the text repeated there, the text repeats side by side: a square, which
the repeated length extends to the left and the following words to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm import words

#: Fewest words and periods of a run.
SHORTEST, PERIODS = 24, 3
RUN = "struct<start: long, length: long, period: long>"


def find_runs(text: list, shortest: int = SHORTEST, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of the sequence, in this order.

    A run is a longest stretch in which elements a smallest ``period`` apart are equal, of at least ``shortest``
    elements and ``periods`` (2 or more) periods.
    """
    # State 1 is the root; 0 stands for none. ``up`` leads to the parent within a splay tree and, from its
    # root, to the state above the path. ``end`` holds, at the root of a splay tree, the last occurrence.
    follow, longest, suffix = [{}, {}], [0, 0], [0, 0]
    left, right, up, end = [0, 0], [0, 0], [0, 0], [0, 0]

    def rotate(x: int, y: int, z: int) -> None:
        """Lifts ``x`` above its parent ``y``, whose parent is ``z``."""
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        else:
            end[x] = end[y]
        up[y], up[x] = x, z

    def splay(x: int) -> None:
        """Makes ``x`` the root of its splay tree."""
        while y := up[x]:
            on_left = left[y] == x
            if not on_left and right[y] != x:
                return
            z = up[y]
            if left[z] == y or right[z] == y:
                if (left[z] == y) == on_left:
                    rotate(y, z, up[z])
                else:
                    rotate(x, y, z)
                rotate(x, up[x], up[up[x]])
            else:
                rotate(x, y, z)

    def state(length: int, above: int, transitions: dict) -> int:
        follow.append(transitions)
        longest.append(length)
        suffix.append(above)
        left.append(0)
        right.append(0)
        up.append(above)
        end.append(0)
        return len(up) - 1

    last, found = 1, {}
    for i, word in enumerate(text):
        new, p = state(i + 1, 1, {}), last
        while p and word not in follow[p]:
            follow[p][word] = new
            p = suffix[p]
        if p:
            q = follow[p][word]
            if longest[q] != longest[p] + 1:
                # The shorter strings of q get a state of their own, right above it on the same path.
                splay(q)
                part = state(longest[p] + 1, suffix[q], follow[q].copy())
                if left[q]:
                    left[part], up[left[q]] = left[q], part
                left[q], up[part], suffix[q] = part, q, part
                while p and follow[p].get(word) == q:
                    follow[p][word] = part
                    p = suffix[p]
                q = part
            suffix[new] = up[new] = q
        last = below = new
        x = up[new]
        while x:
            splay(x)
            distance, common = i - end[x], longest[x]
            if common >= (periods - 1) * distance and common + distance >= shortest:
                found[i - distance - common + 1, distance] = i
            if right[x]:
                end[right[x]] = end[x]
            right[x] = below
            below, x = x, up[x]
        end[below] = i
    return sorted((start, stop - start + 1, period) for (start, period), stop in found.items())


def _stretches(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of parts of the rows that hold all of their runs, mostly none.

    In a run of 24 words and three periods every window of 8 words occurs twice within it. So rows are cut
    where a window is the only one of its kind, and the parts again.
    """
    size = SHORTEST // PERIODS
    begin, stop = before[:-1], before[1:]
    for _ in range(3):
        long = stop - begin >= SHORTEST
        begin, stop = begin[long], stop[long]
        bounds = words.running(stop - begin)
        index = np.repeat(begin - bounds[:-1], stop - begin) + np.arange(bounds[-1])
        window, at = words.windows(hashes[index], bounds, size)
        part = words.row_of(bounds)[at]
        _, kind, times = np.unique(words.mix(window + part.astype(np.uint64)), return_inverse=True, return_counts=True)
        twice = times[kind] > 1
        at, part = at[twice], part[twice]
        cut = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        begin = index[at[cut]]
        stop = index[at[np.append(cut[1:], len(at)) - 1]] + size if len(at) else begin
    return begin, stop


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, by start and period) and ``collapsed``.

    Words are separated by ASCII white space. ``collapsed`` is the text with one space between words and only the
    first period of every run. Null, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows and null ids stay as they are; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in words.slices(batch.column(1)):
                hashes, before = own.words()
                runs: list[list[dict]] = [[] for _ in range(len(own))]
                collapsed = [text.split() for text in batch.column(1).slice(own.first, len(own)).to_pylist()]
                dropped: dict[int, np.ndarray] = {}
                for a, b in zip(*(x.tolist() for x in _stretches(hashes, before))):
                    row = int(np.searchsorted(before, a, "right")) - 1
                    for start, length, period in find_runs(hashes[a:b].tolist()):
                        start += a - int(before[row])
                        runs[row].append({"start": start, "length": length, "period": period})
                        dropped.setdefault(row, np.zeros(len(collapsed[row]), bool))[start + period : start + length] = True
                for row, drop in dropped.items():
                    collapsed[row] = [w for w, d in zip(collapsed[row], drop.tolist(), strict=True) if not d]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(own.first, len(own)), pa.array(runs, run_type), pa.array(map(b" ".join, collapsed), pa.binary())],
                    ["doc_id", "runs", "collapsed"],
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(search, f"doc_id {kind}, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _more_periods(best: Column, run: Column) -> Column:
    """The run with more periods, the first one if both have equally many."""
    return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)


def run_summary(docs: DataFrame) -> DataFrame:
    """For every row its number of runs, the run with the most periods, and digests of runs and collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of periods, rounded down) are null without
    runs. ``runs_sha256`` is taken of one line ``start,length,period`` per run.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.aggregate("runs", F.lit(None).cast(RUN), _more_periods)
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
