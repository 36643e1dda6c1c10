"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from impressa.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def test_documents_without_id_are_held_against_the_benchmark_too(spark, scratch_dir):
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, "nothing of it"), (1, item), (2, "nor here"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, scratch_dir).collect()
    assert {tuple(r) for r in kept} == {rows[1], rows[3], rows[4]}


def test_sequences_hold_the_tokens_of_every_document(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {1: "A short text.", 2: "", 3: "many words " * 2_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    placed = corpus_pipeline.in_sequences(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in placed.groupby("doc_id"):
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*whole.encode(texts[doc_id]).ids, 0]
    assert set(placed["doc_id"]) == set(texts)
