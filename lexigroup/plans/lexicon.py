"""Lexicon score jobs over the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigroup.operators import lexicon as lex
from lexigroup.plans import shared
from lexigroup.sources.tables import read_table


def lexicon_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score on every lexicon dimension, plus the matched ratio."""
    counts = shared.term_counts(spark, root).select("doc_id", "feature", "n")
    docs = shared.documents(spark, root).select("doc_id")
    return lex.lexicon_scores(counts, docs, read_table(spark, root, "lexicon_weights"))


def scores_by_group(spark: SparkSession, root: str, drop_unmatched: bool = False) -> DataFrame:
    """Mean lexicon score per label and dimension."""
    labels = shared.documents(spark, root).select("doc_id", "label")
    return lex.scores_by_group(lexicon_scores(spark, root), labels, drop_unmatched)
