"""Token shards: searches and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.token_shards import TOKENIZER, Encoder, tokenized
from trendlake.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("top", [0, 1, 7, 50_000, 70_000])
@pytest.mark.parametrize("length", [0, 1, 64, 1000])
def test_wavelet_matrix_equals_its_sequence(length, top):
    values = np.random.default_rng(length + top).integers(0, top + 1, length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes())
    assert matrix.all().tolist() == values.tolist()
    for i in range(0, length, 37):
        assert matrix[i] == values[i]
        value, low, high = int(values[i]), i // 2, (i + length) // 2 + 1
        assert matrix.count(value, low, high) == (values[low:high] == value).sum()
        assert matrix.positions(value) == np.flatnonzero(values == value).tolist()
    assert matrix.count(top + 1) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_ids_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    draw, words = random.Random(1), [*vocabulary(400), "it's", "we'll", "'s", "12,500", "naïve", "日本語", "x_y", "\t", "  ", "\n\n ", "…", "<|endoftext|>", " ", "👩‍🚀", "'"]
    texts = ["", None, " ", "\n \n", " a  b   c ", "don't 'quote' 'S", *["".join(draw.choice(words) + draw.choice([" ", "", "  ", "\n"]) for _ in range(80)) for _ in range(300)], prose(draw, words, 50_000)]
    order = list(range(len(texts)))
    draw.shuffle(order)
    found = {r["doc_id"]: r for r in tokenized(table(spark, [(i, texts[i]) for i in order])).collect()}
    tokenizer, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == want, repr(text)[:200]
        at += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_pieces_of_any_text_give_the_tokenizers_ids(kind):
    from tokenizers import Tokenizer

    # Random strings made up for this test, with white space, marks and letters of several scripts.
    draw = random.Random(5)
    signs = [*"aZ9 _'.,-\n\t\r\x1c\x00", "  ", "'s", "'LL", "é", "×", "ж", "日", "ế", "²", "“", "\u0301", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u3000", "👩‍🚀", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, [3] * (len(signs) - 1) + [0.2], k=draw.randrange(12))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids, ends = Encoder(tokenizer).ids(pa.array(["left out", *texts], kind)[1:])
    begin = 0
    for text, end in zip(texts, ends.tolist(), strict=True):
        assert ids[begin:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        begin = end
    assert begin == len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_words_are_merged_once_and_not_split_again():
    from tokenizers import Tokenizer

    class Counting:
        """A tokenizer that notes what it is asked to split and to merge."""

        def __init__(self, inner):
            self.inner, self.model, self.split, self.merged = inner, self, [], []

        def token_to_id(self, token):
            return self.inner.token_to_id(token)

        def encode_batch_fast(self, texts, **options):
            self.split += texts
            return self.inner.encode_batch_fast(texts, **options)

        def tokenize(self, word):
            self.merged.append(word)
            return self.inner.model.tokenize(word)

    counting = Counting(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    encoder = Encoder(counting)
    for _ in range(2):
        encoder.ids(pa.array(["one naïve word, one more word.\nAnd one more", "more words"]))
    assert sorted(counting.merged) == sorted(["one", "ĠnaÃ¯ve", "Ġword", "Ġone", "Ġmore", "And", "more", "Ġwords"])
    assert "".join(counting.split).replace("<|endoftext|>", "").strip(",.\n") == ""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_known_pieces_take_little_memory():
    from tokenizers import Tokenizer

    encoder = Encoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    words, draw = 50_000, random.Random(3)
    texts = pa.array([" ".join("".join(draw.choices("abcdefghij", k=8)) for _ in range(words))])  # words made up for this test
    encoder.ids(texts[:0])
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    encoder.ids(texts)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * words


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("most", [1, 40, 150])
def test_ids_are_right_when_old_pieces_make_room(monkeypatch, most):
    from tokenizers import Tokenizer

    monkeypatch.setattr("trendlake.llm.token_shards.KEPT_PIECES", most)
    monkeypatch.setattr("trendlake.llm.token_shards.ENCODED_AT_ONCE", 7)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoder, draw = Encoder(tokenizer), random.Random(4)
    words = [*vocabulary(200), "x" * 100, "12", "...", "été"]
    for _ in range(30):
        text = " ".join(draw.choices(words, k=60))
        assert encoder.ids(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= most
