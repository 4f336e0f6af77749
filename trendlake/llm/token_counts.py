"""Token counts of whole texts under a lower-casing word BPE tokenizer, mostly without merging.

Such a tokenizer drops white space, cuts every text into words, digits and runs of marks, and merges
within those only. For each string of its vocabulary it is proved once whether it gives exactly one
token when it stands alone. Pieces of text that are such strings count as one; only the others
are merged by the tokenizer, each different one once per Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

TOKENIZER = "word_bpe_49k.json"
#: Tokens that fit into one training sequence.
LIMIT = 2048
#: Characters of counted words that a Python worker remembers.
KEPT_CHARS = 12_000_000
#: Mark of the vocabulary for strings that end a word.
WORD_END = "</w>"

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Between ASCII letters or digits and ASCII marks the tokenizer always cuts, except after an
#: apostrophe, which may begin an ending such as 'll.
_CUT = re.compile(r"(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])|(?<=[!-&(-/:-@\[-`{-~])(?=[A-Za-z0-9])")


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of their words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.kept = 0
        self.single = self._proved_single()

    def _proved_single(self) -> frozenset[str]:
        """The vocabulary strings that give exactly one token when they stand alone."""
        from tokenizers.decoders import ByteLevel

        ends = [t.removesuffix(WORD_END) for t in self.tokenizer.get_vocab() if t.endswith(WORD_END)]
        readable = [t for t in map(ByteLevel().decode, ([t] for t in ends)) if _WORDS.fullmatch(t) and "�" not in t]
        return frozenset(t for t, n in zip(readable, self._merged(readable), strict=True) if n == 1)

    def _merged(self, pieces: list[str]) -> list[int]:
        """Token counts of pieces that hold no special string, encoded in one go."""
        if not pieces:
            return []
        mark = self.special[0]
        (found,) = self.tokenizer.encode_batch_fast([mark.join(pieces) + mark], add_special_tokens=False)
        at = np.flatnonzero(np.array(found.ids) == self.tokenizer.token_to_id(mark))
        return (np.diff(at, prepend=-1) - 1).tolist()

    def _learn(self, words: list[str]) -> None:
        cut = [_CUT.split(w.lower() if w.isascii() else w) for w in words]
        rest = list(set().union(*cut).difference(self.single))
        merged = dict(zip(rest, self._merged(rest), strict=True))
        for word, pieces in zip(words, cut, strict=True):
            self.known[word] = sum(merged.get(p, 1) for p in pieces)
            self.kept += len(word)

    def _forget(self) -> None:
        """Drops the older half of the words once too many characters are kept."""
        if self.kept > KEPT_CHARS:
            for word in list(islice(self.known, (len(self.known) + 1) // 2)):
                self.kept -= len(word)
                del self.known[word]

    def counts(self, texts: list[str]) -> list[int]:
        self._forget()
        whole = [any(s in t for s in self.special) for t in texts]
        words = [[] if w else _WORDS.findall(t) for t, w in zip(texts, whole, strict=True)]
        self._learn(list(set().union(*words).difference(self.known)))
        return [
            len(self.tokenizer.encode(t, add_special_tokens=False).ids) if w else sum(map(self.known.__getitem__, own))
            for t, w, own in zip(texts, whole, words, strict=True)
        ]


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str) -> TokenCounter:
    """One counter for each Python worker, kept from task to task."""
    from tokenizers import Tokenizer

    return TokenCounter(Tokenizer.from_file(tokenizer_file))


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Texts are counted whole, without begin or end tokens; special strings within a text count as the
    tokenizer takes them, as one token. Null and empty texts have 0 bytes and tokens. Repeated
    rows and null ids stay as they are; other columns of ``docs`` are not read. ``tokenizer_file``
    defaults to the word vocabulary in the folder TOKENIZER_DIR and must lie there on every machine.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                own = batch.slice(k, 256)
                found = counter.counts(own.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
