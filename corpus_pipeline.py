"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, with all their
columns, and is stored before the next one starts, so that a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm import decontamination, language_id, packing, secret_scan, similar_texts
from impressa.llm.common import read_table, stored


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    row = F.struct(*docs.columns).alias("document")
    found = language_id.identify(docs.select("text", row), language_id.train(docs))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    first = similar_texts.link_similar(docs, words=5, percent=80).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = first.select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; each is judged by its text, with or without an id.

    Passages of fewer than five words stand in many clean documents and decide nothing here.
    """
    text_key = F.sha2("text", 256)
    leaks = decontamination.find_leaks(docs.select(text_key.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"), shortest=5)
    found = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(found, text_key == found["leaking"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their secrets blanked out; ``n_chars`` follows the text."""
    hidden = secret_scan.redact(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, in pieces, and where each piece stands in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.place(packing.cut(docs, tokenizer, end_id=0))


STAGES = [
    ("language ID", with_language),
    ("n-gram Jaccard join", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("best-fit packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
