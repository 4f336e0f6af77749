"""Benchmark items in texts, as written and with other values; all questions are made up."""

from __future__ import annotations

import random
import tracemalloc

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.decontamination import benchmark_leaks, consistent_cover

ITEM = "A baker named Tom sells 12 loaves for 3 dollars each, then Tom gives 5 loaves to Anna. How many dollars does Tom earn from the loaves that are left?"
OTHER = "A baker named Paul sells 40 loaves for 7 dollars each, then Paul gives 9 loaves to Ruth. How many dollars does Paul earn from the loaves that are left?"
MIXED = "A baker named Paul sells 40 loaves for 7 dollars each, then Ruth gives 9 loaves to Ruth. How many dollars does Omar earn from the loaves that are left?"

#: The same question with values of another number of words, with names that open sentences, and with words put in.
LONGER = "A baker named Mary Ann sells 1,500 loaves for 3.50 dollars each, then Mary Ann gives 2,000 loaves to Ruth. How many dollars does Mary Ann earn from the loaves that are left?"
OPENING = "Tom sells 12 loaves for 3 dollars each at the market in town. Tom gives 5 loaves to his sister after lunch. Tom wants to know how many dollars the loaves that are left will earn."
OPENING_OTHER = OPENING.replace("Tom", "Mary Ann").replace("12", "1,500")
WORDIER = ITEM.replace("then Tom", "and then Tom")


def test_slots_must_be_consistent():
    assert consistent_cover(ITEM, OTHER) == 1.0
    assert consistent_cover(ITEM, MIXED) < consistent_cover(ITEM, OTHER)
    assert consistent_cover(ITEM, "") == 0.0


def test_values_of_any_length_and_words_put_in():
    assert consistent_cover(ITEM, LONGER) == 1.0
    assert consistent_cover(OPENING, OPENING_OTHER) == 1.0
    assert consistent_cover(ITEM, WORDIER) == 1.0


def test_values_of_any_length_are_found(spark):
    items = table(spark, [("baker", ITEM), ("opening", OPENING)], "item_id string, text string")
    texts = {1: LONGER, 2: OPENING_OTHER, 3: WORDIER, 4: "A baker named Tom sells loaves. How many dollars does he earn?"}
    found = benchmark_leaks(table(spark, [(i, f"It was a long day. {t} Nobody knew.") for i, t in texts.items()]), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, "baker"), (2, "opening"), (3, "baker")}


def test_planted_items_and_no_others(spark):
    draw, words = random.Random(3), vocabulary(2000)
    rows = [(i, prose(draw, words, 300)) for i in range(80)]
    planted = {3: ITEM, 7: ITEM.upper(), 11: OTHER, 15: ITEM.replace(" ", "\n")}
    rows = [(i, f"{t[:400]}. {planted[i]} {t[400:]}" if i in planted else t) for i, t in rows]
    items = table(spark, [("baker", ITEM), ("none", prose(draw, words, 40))], "item_id string, text string")
    found = benchmark_leaks(table(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, "baker") for i in planted}


def test_short_items_and_items_that_repeat_themselves(spark):
    chorus = "row the boat along the quiet river now " * 4 + "and then go home"
    items = table(spark, [("capital", "What is the capital of France?"), ("chorus", chorus), ("word", "France")], "item_id string, text string")
    texts = ["Then they asked: what is the capital of France? Nobody knew.", "What is the capital of Spain? Nobody in France knew.", f"They sang: {chorus}. It was late.", "France"]
    found = benchmark_leaks(table(spark, list(enumerate(texts))), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, "capital"), (2, "chorus"), (3, "word")}


def test_long_items_of_equal_words_take_little_memory():
    tracemalloc.start()
    assert consistent_cover("word " * 3000, "word " * 9000) == 1.0
    assert consistent_cover("one two three four " * 700, "one two three five " * 2000) == 0.75
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
