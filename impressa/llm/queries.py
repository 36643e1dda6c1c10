"""The operators applied to the tables of a folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (
    decontamination,
    fill_in_middle,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    secret_scan,
    similar_texts,
    source_divergence,
    token_files,
    toxicity,
    vector_search,
    warc,
)
from .common import id_bucket, read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Documents in the fourth quarter (by the checksum of their id) are held out.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the base kinds' spans."""
    found = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    return found.select(
        "doc_id",
        *(secret_scan.count_kind(secrets, kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.span_list(secrets, secret_scan.BASE_KINDS), 256).alias("base_sha256"),
        secret_scan.span_list(secrets).alias("spans"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read the files back, and describe each document in them."""
    path = scratch_path(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2,048."""
    return pack(read_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Where every piece of these documents stands in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut(docs, tokenizer, end_id=0)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place(described)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read the files back, and describe each page's record."""
    path = scratch_path(spark, "archives")
    warc.write(read_table(spark, folder, "pages"), path)
    return warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    pages = read_table(spark, folder, "pages")
    model = html_extraction.train(pages)
    return html_extraction.extract(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Documents in the last third (by the checksum of their id) are held out.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 3) == 1
    learned = docs.where(~held_out)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(learned.join(labels, "doc_id"), language_id.train(learned))
    return toxicity.classify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    found = similar_texts.link_similar(read_table(spark, folder, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digests of every document's fill-in-the-middle sample, and of the text restored from it."""
    return fill_in_middle.transform(read_table(spark, folder, "documents"), texts=False).drop("output")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least three have, which only the last of them keeps."""
    cleaned = line_dedup.drop_repeated(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each one overuses."""
    return source_divergence.audit(read_table(spark, folder, "documents"))
