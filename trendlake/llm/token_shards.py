"""Token ids of a corpus as searchable, compressed shards.

Documents are range-partitioned in ascending order of their ids, tokenised, and closed with an end
id. Every shard is one wavelet matrix: one self-contained compressed image, written as a row of its
own, from which tokens, counts and occurrences can be read without unpacking the sequence.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.wavelet import WaveletMatrix
from trendlake.llm.words import slices
from trendlake.sources.storage import shared_root

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
#: Tokens after which a shard is closed; a document always stays whole.
SHARD_TOKENS = 4_000_000
#: Bytes of text for one task.
TASK_BYTES = 32 << 20
#: Bytes of text that are encoded together; a document always stays whole.
STEP_BYTES = 12 << 20
#: Encoded pieces that a Python worker keeps, and the longest of them in bytes.
KEPT_PIECES, KEPT_BYTES = 900_000, 64
#: New pieces that are Python objects at a time.
ENCODED_AT_ONCE = 1 << 15

_BREAK = "<|endoftext|>"
#: A word, with the space before it, that the tokenizer takes as one piece.
_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")

#: The character that stands for each byte in a byte-level vocabulary: those without a sign of
#: their own follow after the first 256.
_LETTERS = np.arange(256, dtype="<u2")
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_LETTERS[_HIDDEN] = 256 + np.arange(len(_HIDDEN))

# Kinds of bytes. A text may be cut between two bytes if _AFTER of the first holds the kind of the second.
_ALNUM, _MARK, _QUOTE, _SPACE, _OTHER = 1, 2, 4, 8, 16
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[0x21:0x7F] = [_ALNUM if chr(b).isalnum() else _QUOTE if chr(b) == "'" else _MARK for b in range(0x21, 0x7F)]
_KINDS[[*b" \t\n\v\f\r"]] = _SPACE
_AFTER = np.zeros(256, np.uint8)
_AFTER[_KINDS == _ALNUM] = _MARK | _QUOTE | _SPACE
_AFTER[_KINDS == _MARK] = _ALNUM | _SPACE
_AFTER[_KINDS == _QUOTE] = _SPACE  # an ending such as 's begins with its apostrophe
#: Bytes that surely begin no white space; that of other scripts begins with one of four bytes.
_SOLID = (_KINDS & (_ALNUM | _MARK | _QUOTE)).astype(bool)
_SOLID[0xC3:] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False


def _piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the bytes of texts, which follow each other up to ``ends``, before which they may be cut.

    A byte-level tokenizer never merges across the border of a word, number or run of marks, nor
    across the last space before one of these. A single line break between them stands alone.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = _AFTER[data[:-1]] & _KINDS[data[1:]]
    solid = np.append(_SOLID[data[1:]], False)
    solid[ends[ends > 0] - 1] = False
    starts[:-1] |= (data == 0x20) & solid
    lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    starts[lines[(_AFTER[data[lines - 1]] & _SPACE > 0) & _SOLID[data[lines + 1]]] + 1] = True
    starts[0] = True
    starts[ends] = True
    return starts[:-1]


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of their pieces.

    Such a tokenizer first splits a text into words, numbers, marks and white space and never
    merges across these, so a text may be cut there, and each different piece is encoded once.
    Workers live on after their tasks, so the pieces are held as Arrow data, which takes a small part of
    the memory that as many Python objects would.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known, self.images = pa.array([], pa.binary()), pa.array([], pa.large_binary())
        # The hashes of the known pieces in rising order, and the place of each piece.
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.break_id = tokenizer.token_to_id(_BREAK)

    def _places(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Where each piece is among the known ones; -1 for a new one."""
        if not len(self.known):
            return np.full(len(pieces), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = self.order[at]
        same = pc.equal(self.known.take(pa.array(places)), pieces).to_numpy(zero_copy_only=False)
        return np.where(same, places, -1)

    def _keep(self, pieces: pa.Array, hashes: np.ndarray, images: pa.Array) -> None:
        """Adds new pieces to the known ones; the oldest make room for them."""
        short = pc.less_equal(pc.binary_length(pieces), KEPT_BYTES)
        pieces, images, hashes = (x[-KEPT_PIECES:] for x in (pieces.filter(short), images.filter(short), hashes[short.to_numpy(zero_copy_only=False)]))
        if not len(pieces):
            return
        first = max(0, len(self.known) + len(pieces) - KEPT_PIECES)
        self.known, self.images = pa.concat_arrays([self.known[first:], pieces]), pa.concat_arrays([self.images[first:], images])
        stay, order = self.order >= first, np.argsort(hashes)
        old, hashes = self.hashes[stay], hashes[order]
        at = np.searchsorted(old, hashes)
        self.hashes = np.insert(old, at, hashes)
        self.order = np.insert(self.order[stay] - first, at, order + len(self.known) - len(pieces))

    def _encoded(self, pieces: list[bytes]) -> pa.Array:
        """The ids of pieces. Words are merged at once; the others are split by the tokenizer first."""
        words, rest = [], []
        for piece in pieces:
            (words if _WORD.fullmatch(piece.decode()) else rest).append(piece)
        letters = _LETTERS[np.frombuffer(b"\n".join(words), np.uint8)].tobytes().decode("utf-16-le")
        merge, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in letters.split(chr(_LETTERS[10])) if words else []:
            ids += [t.id for t in merge(word)]
            ends.append(4 * len(ids))
        image = np.array(ids, np.uint32).tobytes()
        found = {word: image[begin:end] for word, (begin, end) in zip(words, pairwise([0, *ends]), strict=True)}
        for k in range(0, len(rest), 2000):
            found |= self._split(rest[k : k + 2000])
        return pa.array([found[p] for p in pieces], pa.large_binary())

    def _split(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encodes pieces together, separated by the end-of-text token; those that hold it, alone."""
        mark = _BREAK.encode()
        alone = {p: self._ids(p).tobytes() for p in pieces if mark in p}
        joined = [p for p in pieces if p not in alone]
        if not joined:
            return alone
        ids = np.append(self._ids(mark.join(joined)), np.uint32(self.break_id))
        image, begin = ids.tobytes(), 0
        for piece, end in zip(joined, np.flatnonzero(ids == self.break_id).tolist(), strict=True):
            alone[piece] = image[4 * begin : 4 * end]
            begin = end + 1
        return alone

    def _ids(self, text: bytes) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, np.uint32)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where those of each text end."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        if not len(ends) or not ends[-1]:
            return np.zeros(0, np.uint32), ends
        _, offsets, content = texts.buffers()
        first = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset]
        data = np.frombuffer(content, np.uint8)[first : first + ends[-1]]

        starts = _piece_starts(data, ends)
        for k in np.flatnonzero(pc.match_substring(texts, _BREAK).to_numpy(zero_copy_only=False)):
            starts[(ends[k - 1] if k else 0) + 1 : ends[k]] = False  # white space before this token is split differently
        at = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()

        different = pieces.dictionary
        begins = slices(pc.binary_slice(different, 0, KEPT_BYTES))
        hashes = np.concatenate([part.hashes(part.bounds[:-1], part.bounds[1:]) for part in begins])
        places = self._places(different, hashes)
        unknown = places < 0
        new = different.filter(pa.array(unknown))
        parts = [self._encoded(new[k : k + ENCODED_AT_ONCE].to_pylist()) for k in range(0, len(new), ENCODED_AT_ONCE)]
        encoded = pa.concat_arrays([self.images[:0], *parts])
        places[unknown] = len(self.known) + np.arange(len(new))
        found = pa.concat_arrays([self.images, encoded]).take(pa.array(places[pieces.indices.to_numpy()]))
        self._keep(new, hashes[unknown], encoded)

        borders = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] // 4
        return np.frombuffer(found.buffers()[2], np.uint32)[: borders[-1]], borders[np.searchsorted(at, ends)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    from tokenizers import Tokenizer

    return Encoder(Tokenizer.from_file(tokenizer_file))


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Writes the ids of all documents below ``path``, in ascending order of ``doc_id``.

    One row per shard: ``shard`` (in order), ``n_tokens``, ``doc_ids``, ``lengths`` (with the end id)
    and ``tokens`` (the compressed wavelet matrix). A null text is empty and gives just the end id;
    null ids come first; rows with equal ids stay together in order of their texts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        max(1, math.ceil(size / TASK_BYTES)), F.col("doc_id").asc_nulls_first()
    ).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        first = TaskContext.get().partitionId() << 32
        ids: list = []
        parts: list[np.ndarray] = []
        lengths: list[int] = []

        def shard() -> pa.RecordBatch:
            nonlocal first, ids, parts, lengths
            tokens = np.concatenate(parts)
            row = [[first], [len(tokens)], pa.array([ids], pa.list_(id_type)), [lengths], [WaveletMatrix.of(tokens).to_bytes()]]
            first, ids, parts, lengths = first + 1, [], [], []
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in row], ["shard", "n_tokens", "doc_ids", "lengths", "tokens"])

        waiting = 0
        for batch in batches:
            id_type = batch.column(0).type
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
            steps = [0, *(np.flatnonzero(np.diff(sizes // STEP_BYTES)) + 1).tolist(), batch.num_rows]
            for low, high in pairwise(steps):
                own = batch.slice(low, high - low)
                tokens, ends = encoder.ids(own.column(1))
                kind = np.uint16 if max(end_id, tokens.max(initial=0)) < 65536 else np.uint32
                tokens, close = tokens.astype(kind), np.array([end_id], kind)
                for doc_id, (begin, end) in zip(own.column(0).to_pylist(), pairwise([0, *ends.tolist()])):
                    ids.append(doc_id)
                    parts += [tokens[begin:end], close]
                    lengths.append(end - begin + 1)
                    waiting += end - begin + 1
                    if waiting >= SHARD_TOKENS:
                        yield shard()
                        waiting = 0
        if ids:
            yield shard()
        pa.default_memory_pool().release_unused()  # the worker lives on

    ordered.mapInArrow(encode, f"shard long, n_tokens long, doc_ids array<{kind}>, lengths array<long>, tokens binary").write.option(
        "compression", "uncompressed"
    ).parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the shards below ``path`` hold for each document, decoded from their bit planes.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One small row per shard of millions of tokens.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tokens = WaveletMatrix.from_bytes(batch.column(3)[k].as_py()).all().astype("<u4")
                ids, lengths = batch.column(1)[k].values, batch.column(2)[k].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends, lengths)]
                shard = pa.array(np.full(len(ends), batch.column(0)[k].as_py()))
                yield pa.RecordBatch.from_arrays([shard, ids, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["shard", "doc_id", "_at", "n_tokens", "ids_crc32"])
        pa.default_memory_pool().release_unused()

    found = shards.select("shard", "doc_ids", "lengths", "tokens").mapInArrow(digest, f"shard long, doc_id {kind}, _at long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select("doc_id", (F.col("_start") + F.col("_at")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the token shards of ``docs`` to the shared folder and returns their digests.

    ``tokenizer_file`` defaults to the byte-level BPE vocabulary in the folder TOKENIZER_DIR.
    """
    import uuid

    spark = docs.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/corpus/tokens-{uuid.uuid4().hex}"
    write_token_shards(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_digests(spark, path)
