"""Countable properties of whole texts, the common input of the quality operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.words import NOT_SPACE, Texts, mix, row_of, running, slices, windows

#: Words in a row that count as repeated when found again in the same text.
REPEAT_WINDOW = 8

COUNTS = {
    "n_chars": "code points",
    "n_words": "words between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters #*$%&|<>",
    "n_upper": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_marks": "characters .,;:!?",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_distinct_words": "different words",
    "n_repeat_words": "words in 8-word windows found twice or more, first included",
}


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS, _DIGITS = _bytes_in("#*$%&|<>"), _bytes_in(".,;:!?"), _bytes_in("0123456789")
_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LEADING = np.ones(256, bool)  # every byte but the later ones of a character
_LEADING[128:192] = False
_NOT_BREAK = np.ones(256, bool)
_NOT_BREAK[10] = False


def _within_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _distinct_per_row(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    row = row_of(before)
    _, first = np.unique(_within_row(hashes, row), return_index=True)
    return np.bincount(row[first], minlength=len(before) - 1)


def _repeated_words(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    found, at = windows(hashes, before, REPEAT_WINDOW)
    keys = _within_row(found, row_of(before)[at])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        begin = at[twice[place] == keys]
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + REPEAT_WINDOW, -1)
    return np.diff(running(np.cumsum(covered)[:-1] > 0)[before])


def counts_of(texts: Texts) -> dict[str, np.ndarray]:
    """All of ``COUNTS`` for each row of a slice."""
    data = texts.data
    begin, end, before = texts.spans(NOT_SPACE)
    hashes = texts.hashes(begin, end)
    line_begin, line_end, _ = texts.spans(_NOT_BREAK)
    with_word = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    line_begin, line_end = line_begin[with_word], line_end[with_word]
    lines_before = np.searchsorted(line_begin, texts.bounds)
    n_lines = np.diff(lines_before)
    leading = _LEADING[data]
    return {
        "n_chars": texts.per_row(leading),
        "n_words": np.diff(before),
        "word_chars": texts.per_row(leading & NOT_SPACE[data]),
        "n_symbols": texts.per_row(_SYMBOLS[data]),
        "n_upper": texts.per_row(_UPPER[data]),
        "n_digits": texts.per_row(_DIGITS[data]),
        "n_marks": texts.per_row(_MARKS[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct_per_row(texts.hashes(line_begin, line_end), lines_before),
        "n_distinct_words": _distinct_per_row(hashes, before),
        "n_repeat_words": _repeated_words(hashes, before),
    }


def text_stats(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and all of ``COUNTS`` for every row of ``docs``; a null text counts as empty.

    One pass over the texts, without a shuffle; repeated rows stay repeated.
    """
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in ("doc_id", *keep)] + [T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [counts_of(s) for s in slices(batch.column(batch.num_columns - 1))]
            if parts:
                columns = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], ["doc_id", *keep, *COUNTS])

    return docs.select("doc_id", *keep, "text").mapInArrow(count, schema)


def ratios() -> dict[str, F.Column]:
    """Scale-free features of a text as Spark expressions over its counts; 0 for an empty text."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    letters = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "upper_share": F.col("n_upper") / letters,
        "digit_share": F.col("n_digits") / letters,
        "marks_per_word": F.col("n_marks") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "distinct_word_share": F.col("n_distinct_words") / words,
        "repeat_word_share": F.col("n_repeat_words") / words,
    }
