"""Ranked search for given texts by the words they share with documents, without random access.

One pass over the documents writes the postings of all searched terms, in shards of documents. Within a
shard the postings of a term are ordered by impact and read block by block: every document
has a lower bound (the impacts read so far) and an upper bound (what its unread terms may still add).
Reading ends when no document whose bounds are apart can reach the best ones any more, so their
membership, ties and scores are exact. Spark merges the best documents of the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trendlake.llm import words
from trendlake.llm.scratch import written

#: Bytes that belong to terms: digits, letters and every byte of a non-ASCII character.
TERMS = words.LETTERS.copy()
TERMS[48:58] = True
#: Bytes of text whose postings make up one shard.
SHARD_BYTES = 32 << 20
#: Items that one pass over the documents searches for.
ITEMS_AT_ONCE = 2000
#: Postings of each term read in the first round; every round reads twice as many.
FIRST_BLOCK = 128

_POSTINGS = "lengths array<int>, terms array<int>, df array<int>, docs array<int>, counts array<int>"


def _item_terms(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its different terms (hashes) and how often it holds each."""
    found = []
    for part in words.slices(pa.array(texts, pa.string())):
        hashes, before = part.words(TERMS, fold_case=True)
        found += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(before[:-1], before[1:])]
    return found


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Shards of documents: their ids and numbers of terms, and where the terms of ``vocabulary`` occur.

    ``terms`` are positions in the sorted ``vocabulary``; the first ``df[0]`` entries of ``docs`` (positions
    in the shard) and ``counts`` belong to the first of them, and so on.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shard(ids: list[pa.Array], lengths: list[np.ndarray], keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key, count = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key, kind="stable")
        term, doc = np.divmod(key[order], 1 << 32)
        used, df = np.unique(term, return_counts=True)
        rows = [pa.concat_arrays(ids), *(pa.array(x, pa.int32()) for x in (np.concatenate(lengths), used, df, doc, count[order]))]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(r)], pa.int32()), r) for r in rows]
        return pa.RecordBatch.from_arrays(columns, ["doc_ids", "lengths", "terms", "df", "docs", "counts"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: tuple[list, list, list, list] = ([], [], [], [])
        n = size = 0
        for batch in batches:
            for own in words.slices(batch.column(1)):
                hashes, before = own.words(TERMS, fold_case=True)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                key, count = np.unique((at[hit] << 32) + words.row_of(before)[hit] + n, return_counts=True)
                for part, new in zip(parts, (batch.column(0).slice(own.first, len(own)), np.diff(before), key, count), strict=True):
                    part.append(new)
                n, size = n + len(own), size + len(own.data)
                if size >= SHARD_BYTES:
                    yield shard(*parts)
                    parts, n, size = ([], [], [], []), 0, 0
        if n:
            yield shard(*parts)

    return docs.select("doc_id", "text").mapInArrow(collect, f"doc_ids array<{kind}>, {_POSTINGS}")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the ``k`` highest sums of impacts, and these sums, from lists read in order.

    Each list holds documents and their impacts, highest first. All documents as good as the last one
    are returned, in no order; documents without any impact are not.
    """
    low = np.zeros(n_docs, np.int64)
    unseen = np.ones((len(lists), n_docs), bool)
    begin, block = 0, FIRST_BLOCK
    while True:
        missing = np.zeros(n_docs, np.int64)
        for (docs, impacts), own in zip(lists, unseen, strict=True):
            new = docs[begin : begin + block]
            low[new] += impacts[begin : begin + block]
            own[new] = False
            if begin + block < len(docs):
                missing += own * impacts[begin + block - 1]
        last = max(int(np.partition(low, -k)[-k]) if n_docs >= k else 0, 1)
        if not ((missing > 0) & (low + missing >= last)).any():
            best = np.flatnonzero(low >= last)
            return best, low[best]
        begin, block = begin + block, 2 * block


def _search(docs: DataFrame, items: list[Row], k: int, item_kind: DataType) -> DataFrame:
    """The ``k`` best documents of each shard for each item: ``item``, ``item_id``, ``doc_id``, ``score``."""
    wanted = _item_terms([r["text"] for r in items])
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(t for t, _ in wanted)]))
    index = written(_postings(docs, vocabulary), "postings")

    totals = index.select(
        F.size(F.filter("lengths", lambda n: n > 0)).alias("docs"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms"),
    ).agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = (int(x or 0) for x in totals)
    df = np.zeros(len(vocabulary), np.int64)
    # One row for each searched term.
    for term, n in index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).groupBy("t.terms").agg(F.sum("t.df")).toLocalIterator():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = [(np.searchsorted(vocabulary, terms), times) for terms, times in wanted]
    item_ids = pa.array([r["item_id"] for r in items], to_arrow_type(item_kind))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, *arrays = (c[row].values for c in batch.columns)
                lengths, terms, own_df, at, counts = (a.to_numpy(zero_copy_only=False).astype(np.int64) for a in arrays)
                # Positions in ascending order of the ids decide between equal scores.
                order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
                place = np.empty(len(ids), np.int64)
                place[order] = np.arange(len(ids))
                norm = 100 - 25 + (25 * lengths * n_docs) // max(n_terms, 1)
                impact = (1_000_000_000 * counts) // (1000 * counts + 12 * norm[at])
                lists = {}
                for term, end, n in zip(terms.tolist(), np.cumsum(own_df).tolist(), own_df.tolist()):
                    own = end - n + np.argsort(-impact[end - n : end], kind="stable")
                    lists[term] = place[at[own]], impact[own]
                for item, (own_terms, times) in enumerate(queries):
                    read = [(lists[t][0], lists[t][1] * (weight[t] * n)) for t, n in zip(own_terms.tolist(), times.tolist()) if t in lists and weight[t]]
                    if read:
                        best, score = best_documents(read, len(ids), k)
                        first = np.lexsort((best, -score))[:k]
                        number = np.full(len(first), item)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(number, pa.int32()), item_ids.take(pa.array(number)), ids.take(pa.array(order[best[first]])), pa.array(score[first])],
                            ["item", "item_id", "doc_id", "score"],
                        )

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    return index.select("doc_ids", "lengths", "terms", "df", "docs", "counts").mapInArrow(
        search, f"item int, item_id {item_kind.simpleString()}, doc_id {doc_kind}, score long"
    )


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each row of ``items``.

    Terms are runs of digits, ASCII letters (case ignored) and non-ASCII characters, in whole texts. A
    term's weight falls with the number of documents that hold it; in a document its impact grows with
    its occurrences, less and less, and falls with the document's length. Scores are whole numbers, so
    runs agree. Equal scores go by ascending ``doc_id``, nulls last.

    Null, empty or unmatched items have no rows. Equal rows of ``items`` count once; different texts under
    one ``item_id`` are ranked apart. Documents that are repeated rank as often as they occur. Other
    columns are not read. Items pass through Spark's driver in blocks of ``ITEMS_AT_ONCE``, each of which
    takes one pass over the documents.
    """
    kind = items.schema["item_id"].dataType
    rows = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct().toLocalIterator()
    blocks = [_search(docs, list(block), k, kind).withColumn("block", F.lit(b)) for b, block in enumerate(batched(rows, ITEMS_AT_ONCE))]
    if not blocks:
        blocks = [_search(docs, [], k, kind).withColumn("block", F.lit(0))]
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, blocks).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
