"""Corpus preparation jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.llm import benchmark_leaks, language, licenses, lines, mixing, near_texts, packing, page_text, url_filter, vectors
from lexigroup.llm.license_texts import LICENSE_TEMPLATES
from lexigroup.llm.storage import read_table
from lexigroup.operators.numbering import number_rows

#: Listed address rules: verdict, host, path.
ADDRESS_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Weights of the sources in a mix, in the order of their names and starting over after the last.
SOURCE_WEIGHTS = [5, 2, 1]


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and the digest of the rest."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = lines.drop_frequent_lines(documents, min_documents=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents, tokenizer).drop("ids")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, root, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    samples = language.training_samples(documents.where("not held_out"))
    return language.identify_languages(documents, samples, keep=["doc_id", "held_out"])


def judged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by listed rules or by rules mined from labelled pages."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels")
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filter.judge_urls(pages, labelled, ADDRESS_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_page_text(read_table(spark, root, "pages").select("page_id", "url", "html"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and which vector of each group to keep."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), threshold=0.95)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents with its coverage and span."""
    return licenses.scan_licenses(read_table(spark, root, "documents"), LICENSE_TEMPLATES)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that stands in a document with at most a fifth of its words edited."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(documents, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return near_texts.near_texts(read_table(spark, root, "documents"), percent=80)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources have their weights."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    numbered = number_rows(documents.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.col("place") - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"))
    mixed = mixing.mix_documents(documents, numbered.select("source", weight.alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
