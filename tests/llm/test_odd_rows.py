"""Every corpus operator on odd rows and on empty tables."""

from __future__ import annotations

import pytest

from tests.llm.corpus import odd_documents, table
from trendlake.llm import decontamination, language_model, licenses, mixing, near_duplicates, quality_classifier, quality_rules, sharding, token_shards, toxicity

LABELS = [(i, i % 2, (i + 1) % 2) for i in range(9, 21)] + [(None, 1, 0), (9, None, None), (999, 1, 1)]
LABEL_COLUMNS = "doc_id long, quality int, toxic int"
#: Operators that return a row per document.
PER_DOCUMENT = {
    "quality_rules": lambda d, labels: quality_rules.quality_rules(d, labels),
    "quality_scores": lambda d, labels: quality_classifier.quality_scores(d, labels),
    "toxicity": lambda d, labels: toxicity.toxicity(d, labels),
    "near_duplicates": lambda d, labels: near_duplicates.near_duplicates(d),
    "model_scores": lambda d, labels: language_model.model_scores(d),
    "mix_plan": lambda d, labels: mixing.mix_plan(d),
    "shard_documents": lambda d, labels: sharding.shard_documents(d),
    "tokenized": lambda d, labels: token_shards.tokenized(d),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_each_row_has_one_result(spark, name):
    docs = odd_documents(spark)
    found = PER_DOCUMENT[name](docs, table(spark, LABELS, LABEL_COLUMNS)).select("doc_id").collect()
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_no_documents_and_no_labels(spark, name):
    none = odd_documents(spark).where("doc_id < -1")
    assert PER_DOCUMENT[name](none, table(spark, [], LABEL_COLUMNS)).count() == 0


@pytest.mark.parametrize("name", ["quality_rules", "quality_scores", "toxicity"])
def test_documents_without_labels(spark, name):
    docs = odd_documents(spark)
    assert PER_DOCUMENT[name](docs, table(spark, [], LABEL_COLUMNS)).count() == docs.count()


def test_leaks_and_licences_of_odd_rows(spark):
    docs = odd_documents(spark)
    items = table(spark, [("a", None), ("b", ""), (None, "one"), ("c", "one"), ("c", "one")], "item_id string, text string")
    assert {tuple(r) for r in decontamination.benchmark_leaks(docs, items).select("doc_id", "item_id").collect()} == {(3, "c"), (4, "c")}
    assert decontamination.benchmark_leaks(docs, items.where("false")).count() == 0
    assert decontamination.benchmark_leaks(docs.where("false"), items).count() == 0
    files = docs.withColumnRenamed("lang", "path")
    assert licenses.license_scan(files).count() == files.count()
    assert licenses.license_scan(files.where("false")).count() == 0
