"""Which texts count as one JSON value, and how record fields are taken from them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trendlake.functions.numeric import round_ratio_half_up
from trendlake.operators.ranking import ordered_positions
from trendlake.sources.json_body import is_one_value
from trendlake.sources.raw_files import record_rows


def _kind(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return "{" if isinstance(value, dict) else "[" if isinstance(value, list) else None


def test_one_value_and_nothing_else(spark):
    texts = [
        '{"a":1}', '{"a":1}\n', '\t {"a":[1,{"b":2}]} \r\n', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x}', '{"a":[1,2', '{"a":1', "[1]", '[{"a":1}] ',
        '[{"a":1},{"b"', "[]", "", "  ", None, "{}", "5", '{"a":1}]', '{"a":1}] [', '{"a":1}] {}', "[1]]", "[1],[2]",
        "{'a':1}", "{'source':'github','records':[]}", '{"a":1}, 0] junk', '{"a":1}, "x"] {', "[1], 0]", '{"a":"it\'s"}',
    ]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_one_value(F.col("t"), "{").alias("o"), is_one_value(F.col("t"), "[").alias("l"))
    for t, is_object, is_list in found.collect():
        assert (is_object, is_list) == (_kind(t) == "{", _kind(t) == "["), t


def test_numbers_keep_their_text_and_repeated_keys_their_record(spark):
    records = '[{"repo_id":5,"stars":12.0,"forks":7,"is_fork":false,"topics":["a",null],"name":"n","name":"m"},{"repo_id":6,"stars":"3"}]'
    body = f'{{"source":"github","batch_date":"2026-07-01","record_count":2,"ingested_at":"t","records":{records}}}\n'
    files = spark.createDataFrame([("github/github_2026-07-01.json", "github", body)], "path string, source string, body string")
    first, second = record_rows(files, "github").orderBy("seq").collect()
    assert (first["repo_id"], first["stars"], first["forks"], first["is_fork"], first["topics"]) == (5, "12.0", "7", "false", ["a", None])
    assert first["name"] in ("n", "m") and (second["repo_id"], second["stars"], second["name"]) == (6, "3", None)


def test_totals_beyond_64_bits_when_scaled(spark):
    row = spark.range(1).select(round_ratio_half_up(F.lit(10**15), F.lit(3 * 10**15), 2, 100).alias("share")).first()
    assert row["share"] == 33.33


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_of_a_million_rows_with_more_columns(spark, reuse):
    n = 1_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.col("id").alias("more"), F.lit("text").alias("other"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        numbered = ordered_positions(rows, [F.col("key")])
        assert tuple(numbered.agg(F.count_distinct("_pos"), F.min("_pos"), F.max("_pos")).first()) == (n, 1, n)
        assert numbered.where("_pos % 100000 = 1").orderBy("_pos").toPandas()["key"].is_monotonic_increasing
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
