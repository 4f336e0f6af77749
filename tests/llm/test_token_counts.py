"""Token counts equal the tokenizer's own on ordinary and odd texts."""

from __future__ import annotations

import os
import random

import pytest

from tests.llm.corpus import odd_documents, prose, table, vocabulary
from trendlake.llm.token_counts import TOKENIZER, TokenCounter, token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _plain(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_of_odd_strings(tokenizer):
    draw = random.Random(5)
    parts = [*vocabulary(300), "Don't", "we'LL", "'s", "'", "''re", "12,500", "naïve", "é", "x̃", "ΑΣ", "İ", "日本語", "…", "”,", "≮", "\xa0", "\x1c", " ", "\x00", "<|endoftext|>", "<|", "👩‍🚀", "ǅ", "½", "_", "-", ".", "~", "\t", "ß", "ſ", "K"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", "", " ", "\n"]) for _ in range(draw.randint(0, 12))) for _ in range(20_000)]
    counter = TokenCounter(tokenizer)
    for text, n in zip(texts, counter.counts(texts), strict=True):
        assert n == _plain(tokenizer, text), repr(text)


def test_single_strings_are_proved(tokenizer):
    counter = TokenCounter(tokenizer)
    assert {"the", "hello", "."} <= counter.single
    assert all(_plain(tokenizer, s) == 1 for s in list(counter.single)[::50])


def test_a_full_memory_forgets_older_words_only(tokenizer, monkeypatch):
    monkeypatch.setattr("trendlake.llm.token_counts.KEPT_CHARS", 500)
    counter, words = TokenCounter(tokenizer), vocabulary(400)
    for k in range(0, len(words), 20):
        text = " ".join(words[k : k + 20])
        assert counter.counts([text]) == [_plain(tokenizer, text)]
    assert words[-1] in counter.known and words[0] not in counter.known


def test_whole_tables(spark, tokenizer):
    docs = odd_documents(spark)
    found = token_counts(docs)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()), _plain(tokenizer, r["text"])) for r in docs.collect())
    rows = found.collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in rows) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in rows)
    assert token_counts(docs.limit(0)).count() == 0
    long = table(spark, [(1, prose(random.Random(2), vocabulary(100), 5000))])
    assert token_counts(long).first()["over_limit"]
