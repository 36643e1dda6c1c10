"""Records and stopped writes that once failed or lost data; all rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from impressa.functions.numbers import whole_number
from impressa.plans.reports import inferred_objects
from impressa.schema import ROLLUP_SCHEMA, SERVING_COLUMNS
from impressa.sinks.serving import ServingStore
from impressa.sources.json_lines import classify_line
from impressa.sources.json_values import json_text, split_values


def kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, raw) for _, kind, raw, _ in split_values(text, open_end=False)]


def test_constants_are_not_json():
    assert kinds('{"a":NaN}\n{"b":1}') == [("bad", '{"a":NaN}'), ("object", '{"b":1}')]
    assert kinds("Infinity\n7") == [("bad", "Infinity"), ("scalar", "7")]


def test_numbers_keep_their_text_and_half_characters_are_replaced():
    digits = "9" * 5000
    (_, _, _, obj), = split_values('{"a":-0,"b":%s,"c":"\\ud83d!","d":"\\ud83d\\ude00"}' % digits, open_end=False)
    assert [json_text(v) for v in obj.values()] == ["-0", digits, "�!", "\U0001f600"]


def test_digits_before_a_line_break_are_no_number(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("+8",)], "t string")
    assert [r[0] for r in rows.select(whole_number(F.col("t"), F.lit("s"), trim_spaces=False)).collect()] == [7, None, 8]


def test_fields_of_objects_with_repeated_keys_survive(spark):
    objects = spark.createDataFrame([('{"x":1,"x":2,"only":3}',), ('{"y":1}',)], "text string")
    found, _ = inferred_objects(objects)
    assert sorted(found.select("record.*").columns) == ["only", "x", "y"]


def batch(spark, count: int):
    values = [None if f.name != "count_event" else count for f in ROLLUP_SCHEMA.fields]
    return spark.createDataFrame([values], ROLLUP_SCHEMA)


def table(spark, folder: str, rows) -> ServingStore:
    """A store that took over ``rows`` as an existing table."""
    rows.write.parquet(folder + "/existing")
    store = ServingStore(spark, folder + "/table")
    assert store.take_over(folder + "/existing") and not store.take_over(folder + "/existing")
    return store


def test_batches_stopped_before_their_commit_do_not_count(spark, scratch_dir):
    store = table(spark, scratch_dir, batch(spark, 100))

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.apply("stopped", batch(spark, 5), stored=stop)
    store.apply("next", batch(spark, 1))
    assert [r.count_event for r in store.read().collect()] == [101]
    assert store.apply("stopped", batch(spark, 5)) and not store.apply("stopped", batch(spark, 5))
    assert [r.count_event for r in store.read().collect()] == [106]


def test_new_empty_table_has_columns_and_takes_batches(spark, scratch_dir):
    store = ServingStore(spark, scratch_dir + "/table")
    assert store.create() and not store.create()
    assert store.read().columns == SERVING_COLUMNS
    store.apply("one", batch(spark, 5))
    assert [r.count_event for r in store.read().collect()] == [5]


def test_standardised_terms_outlast_later_batches(spark, scratch_dir):
    store = table(spark, scratch_dir, batch(spark, 2).withColumn("search_term", F.lit("hoà")))
    assert store.standardize_terms() == [None]
    store.apply("next", batch(spark, 1).withColumn("search_term", F.lit("hòa")))
    assert [(r.search_term, r.count_event) for r in store.read().collect()] == [("hòa", 3)]
    assert store.standardize_terms() == []


def test_lines_with_constants_are_bad():
    assert [classify_line(line)[0] for line in ('{"a":NaN}', "-Infinity", '{"a":1}', " 7 ", "[", "[" * 100_000)] == ["bad", "bad", "object", "scalar", "bad", "bad"]
