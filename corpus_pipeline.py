"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
the columns of the documents table; the last returns the packed pieces.  ``run``
writes what each stage returns before the next one starts, so that a lost
executor never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.llm import benchmark_leaks, language, lines, near_texts, packing
from lexigroup.llm.storage import read_table, written

#: Texts that share less with every known language are no prose.
MIN_LANGUAGE_SCORE = 0.5


def whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage needs, and each row whole, safe from columns that the stage adds."""
    return docs.select(*needed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language of the labelled ones."""
    found = language.identify_languages(whole_rows(docs, "text"), language.training_samples(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave each line of ten or more documents in one of them; drop documents that have nothing else."""
    cleaned = lines.drop_frequent_lines(whole_rows(docs, "doc_id", "text"), min_documents=10, keep_one=True)
    left = cleaned.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_texts.drop_near_copies(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = benchmark_leaks.find_leaks(whole_rows(docs, "text"), read_table(spark, root, "benchmark"))
    return found.where(F.size("leaks") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in sequences of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
