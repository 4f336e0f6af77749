"""Which licence covers each file of a tree.

Headers, footers and licence files are compared with known licence texts by the cosine of their
sparse TF-IDF vectors, every line and every paragraph of a file for itself, so that neither a wrapped
text nor a single line directly above code is missed. A file without a licence of its own
takes that of the nearest directory above it: the licence in the directory's licence file, or else
the only one that its files name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.license_texts import LICENSE_TEXTS
from trendlake.llm.scratch import written
from trendlake.llm.words import LETTERS, Texts, row_of, running, slices

#: Least cosine between a paragraph and a licence text.
LEAST_COSINE = 0.7
LICENSE_FILE = r"(?i)^(li[cs]en[cs]e|copying|copyright|notice|unlicense)([.\-].*)?$"

_WORD = LETTERS.copy()
_WORD[48:58] = True
_LINE = np.ones(256, bool)  # up to a line break or a tag
_LINE[[10, 60, 62]] = False
#: Bytes before a line's first word that mark it as a comment of its own where they add up to 2 (``#``, ``//``, ``--``).
_MARKS = np.zeros(256, np.int64)
_MARKS[[35, 37, 59]], _MARKS[[45, 47]], _MARKS[42] = 2, 1, -1000

#: Words that tell variants of a licence apart.
_VARIANT_WORDS = ("lesser", "affero", "later", "endorse", "3", "2", "1")

_NAMES = [name for name, texts in LICENSE_TEXTS.items() for _ in texts]
_TEXTS = [text for texts in LICENSE_TEXTS.values() for text in texts]


def _vocabulary() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words in licence texts, and how often each text (column) has them."""
    words, counts = [], []
    for text in _TEXTS:
        (part,) = slices(pa.array([text]))
        own, n = np.unique(part.words(_WORD, fold_case=True)[0], return_counts=True)
        words.append(own)
        counts.append(n)
    words.append(next(slices(pa.array([" ".join(_VARIANT_WORDS)]))).words(_WORD, fold_case=True)[0])
    vocabulary = np.unique(np.concatenate(words))
    table = np.zeros((len(vocabulary), len(_TEXTS)))
    for k, (own, n) in enumerate(zip(words, counts)):
        table[np.searchsorted(vocabulary, own), k] = n
    return vocabulary, table


_WORDS, _TABLE = _vocabulary()
_VARIANT_PLACES = np.searchsorted(_WORDS, [next(slices(pa.array([w]))).words(_WORD, fold_case=True)[0][0] for w in _VARIANT_WORDS])
#: Tags within running text.
_INLINE = np.sort(next(slices(pa.array(["a abbr b br code em font i small span strong u"]))).words(_WORD, fold_case=True)[0])


def _joined(part: Texts, begin: np.ndarray, end: np.ndarray, row: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The paragraph of each line, or -1 for a tag within running text.

    A paragraph ends at an empty line, at any other tag and at the end of a comment. A line of comment
    marks alone is empty. ``first`` and ``hashes`` are the words of all lines.
    """
    data = part.data
    word = np.searchsorted(first, begin)
    filled = word < np.searchsorted(first, end)
    tag = (data[np.maximum(begin - 1, 0)] == 60) & (begin > 0)
    inline = np.zeros(len(begin), bool)
    named = np.flatnonzero(tag & filled)
    inline[named] = np.isin(hashes[word[named]], _INLINE)
    kept = np.flatnonzero(~inline)
    breaks, marks = running(data == 10), running(_MARKS[data])
    start = begin.copy()
    start[filled] = first[word[filled]]
    comment = marks[start] - marks[begin] >= 2
    closes = (data[end - 1] == 47) & (data[np.maximum(end - 2, 0)] == 42)
    one, two = kept[:-1], kept[1:]
    goes_on = (row[one] == row[two]) & filled[one] & filled[two] & ~tag[one] & ~tag[two] & ~closes[one]
    n_breaks = breaks[begin[two]] - breaks[end[one]]
    goes_on &= (n_breaks == 0) | ((n_breaks == 1) & (comment[one] == comment[two]))
    out = np.full(len(begin), -1)
    out[kept] = np.cumsum(np.concatenate([[True], ~goes_on])[: len(kept)]) - 1
    return out


def _paragraphs(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each line, and of each paragraph of several lines: place in the vocabulary or -1,
    line or paragraph, count; and the row of each line or paragraph."""
    begin, end, before = part.spans(_LINE)
    first, last, _ = part.spans(_WORD)
    hashes = part.hashes(first, last, fold_case=True)
    rows = row_of(before)
    line = np.searchsorted(begin, first, "right") - 1
    joined = _joined(part, begin, end, rows, first, hashes)
    n_lines = np.bincount(joined[joined >= 0])
    several = np.flatnonzero(n_lines > 1)
    number = np.full(len(n_lines) + 1, -1)  # the last one is for tags
    number[several] = len(begin) + np.arange(len(several))
    again = np.flatnonzero(number[joined[line]] >= 0)
    opening = np.searchsorted(np.maximum.accumulate(joined), several) if len(several) else several
    rows = np.concatenate([rows, rows[opening]])
    hashes, paragraph = np.concatenate([hashes, hashes[again]]), np.concatenate([line, number[joined[line[again]]]])
    order = np.lexsort((hashes, paragraph))
    hashes, paragraph = hashes[order], paragraph[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (paragraph[1:] != paragraph[:-1])
    at = np.flatnonzero(new)
    place = np.minimum(np.searchsorted(_WORDS, hashes[at]), len(_WORDS) - 1)
    place[_WORDS[place] != hashes[at]] = -1
    return np.column_stack([place, paragraph[at], np.diff(np.append(at, len(hashes)))]), rows


def _inverse_frequency(files: DataFrame) -> np.ndarray:
    """Weight of each vocabulary word, and last of any other word, from all paragraphs of all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(_WORDS) + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found, rows = _paragraphs(part)
                total[:-1] += np.bincount(found[found[:, 0] >= 0, 0], minlength=len(_WORDS))
                total[-1] += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    sums = files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(_WORDS) + 1)
    total[sums["word"]] = sums["n"]
    weights = np.log((total[-1] + 1) / (total[:-1] + 1)) + 1
    return np.append(weights, np.median(weights))


def _variant(name: str, paragraph: set[str], text: set[str]) -> str:
    """The variant of a licence that a matching paragraph names, by the variant words in it and in the whole text.

    The GNU licences differ in kind, version and whether later versions are allowed too; BSD licences in the clause on
    endorsement, which has a paragraph of its own. A notice that only points to a licence file stays as it is.
    """
    if name == "BSD":
        return "BSD-3-Clause" if "endorse" in text else "BSD-2-Clause"
    if "GPL-" not in name:
        return name
    kind = "LGPL" if "lesser" in paragraph else "AGPL" if "affero" in paragraph else "GPL"
    version = "3.0" if "3" in paragraph else "2.1" if {"2", "1"} <= paragraph and kind == "LGPL" else "2.0" if "2" in paragraph else name.split("-")[1]
    return f"{kind}-{version}-{'or-later' if 'later' in paragraph else 'only'}"


def _variant_words(found: np.ndarray, owner: np.ndarray) -> dict[int, set[str]]:
    """The variant words of each ``owner`` (a paragraph or a text) that has any."""
    out: dict[int, set[str]] = {}
    for place, word in zip(_VARIANT_PLACES.tolist(), _VARIANT_WORDS):
        for o in np.unique(owner[found[:, 0] == place]).tolist():
            out.setdefault(o, set()).add(word)
    return out


def own_licenses(files: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys``, ``path``, and the best matching licence of each file with its cosine; null where none matches."""
    idf = _inverse_frequency(files)
    vectors = _TABLE * idf[:-1, None]
    vectors /= np.linalg.norm(vectors, axis=0)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str | None] = []
            best: list[float | None] = []
            for part in slices(batch.column(1)):
                found, rows = _paragraphs(part)
                weight = found[:, 2] * idf[found[:, 0]]
                length = np.sqrt(np.bincount(found[:, 1], weight**2, len(rows)))
                known = found[:, 0] >= 0
                # Only paragraphs whose known words could reach the least cosine are compared.
                reach = np.sqrt(np.bincount(found[known, 1], weight[known] ** 2, len(rows))) >= LEAST_COSINE * np.maximum(length, 1e-9)
                own = np.flatnonzero(known & reach[found[:, 1]])
                paragraphs, index = np.unique(found[own, 1], return_inverse=True)
                dots = np.zeros((len(paragraphs), len(_TEXTS)))
                np.add.at(dots, index, vectors[found[own, 0]] * weight[own, None])
                cosine = dots / length[paragraphs, None] if len(paragraphs) else dots
                in_paragraph, in_text = _variant_words(found, found[:, 1]), _variant_words(found, rows[found[:, 1]])
                name, value = [None] * len(part), [None] * len(part)
                for paragraph, p, scores in zip(paragraphs.tolist(), rows[paragraphs].tolist(), cosine):
                    k = int(np.argmax(scores))
                    if scores[k] >= LEAST_COSINE and (value[p] is None or scores[k] > value[p]):
                        name[p], value[p] = _variant(_NAMES[k], in_paragraph.get(paragraph, set()), in_text.get(p, set())), float(scores[k])
                names += name
                best += value
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(names, pa.string()), pa.array(best, pa.float64())], ["path", *keys, "license", "cosine"]
            )

    kinds = "".join(f"`{k}` {files.schema[k].dataType.simpleString()}, " for k in keys)
    return files.select("path", "text", *keys).mapInArrow(match, f"path string, {kinds}license string, cosine double").select(*keys, "path", "license", "cosine")


def license_scan(files: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The licence of every file, its own or inherited.

    ``files`` has ``path`` (parts joined by ``/``), ``text`` and the columns ``keys``, which are kept. Returns these,
    ``path``, ``license`` (SPDX identifier), ``cosine`` (null if inherited) and ``inherited_from`` (the directory,
    empty for the root). The last three are null for a file that no licence covers; a null path inherits
    nothing, and null or empty texts have no licence of their own. Texts are read whole. Where licence files
    of one directory name several licences, any of them may be chosen: ``Apache-2.0 OR MIT``. Each input
    row gives one row.
    """
    parent = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.when(F.col("path").isNotNull(), F.lit("")))
    own = written(own_licenses(files, keys).withColumn("dir", parent), "own-licenses")
    is_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)
    named = own.where("license is not null and dir is not null").groupBy("dir").agg(
        F.sort_array(F.collect_set(F.when(is_file, F.col("license")))).alias("files"), F.min("license").alias("low"), F.max("license").alias("high")
    )
    declared = named.select(F.col("dir").alias("above"), F.coalesce(F.when(F.size("files") > 0, F.array_join("files", " OR ")), F.when(F.col("low") == F.col("high"), F.col("low"))).alias("inherited")).where("inherited is not null")
    parts = F.split("dir", "/")
    ancestors = own.where("dir is not null").select("dir").distinct().select(
        "dir", F.explode(F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))).alias("above")
    )
    nearest = ancestors.distinct().join(declared, "above").groupBy("dir").agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("from"))
    inherits = F.col("license").isNull()
    return own.join(nearest, "dir", "left").select(
        *keys, "path", F.coalesce("license", "from.inherited").alias("license"), "cosine", F.when(inherits, F.col("from.above")).alias("inherited_from")
    )


def site_paths(pages: DataFrame) -> DataFrame:
    """Web pages as files: the address without scheme, query and fragment is the path.

    An address that names a site or a directory is the file ``index`` in it, so each site is a directory
    of its own. An empty address has no path.
    """
    address = F.regexp_replace(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), r"[?#](?s:.*)$", "")
    path = F.when(address.rlike("/$") | ~address.contains("/"), F.concat(F.regexp_replace(address, "/+$", ""), F.lit("/index"))).otherwise(address)
    return pages.select("page_id", F.when(address.rlike("[^/]"), path).alias("path"), F.col("html").alias("text"))
