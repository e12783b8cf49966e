"""Weighted-dictionary scores of documents.

A dimension's score is the count-weighted mean dictionary weight over the
document's tokens matched in that dimension (0 when none match); ``ratio``
is tokens matched in any dimension over tokens matched in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.session import broadcast_if_small, small_values


def normalised_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lower-cased entries; entries that coincide after lower-casing take their mean weight."""
    return lexicon.groupBy(F.lower("feature").alias("feature"), "score_type").agg(F.avg("weight").alias("weight"))


def lexicon_scores(counts: DataFrame, docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(doc_id, score_type, score)`` for every document and dimension, plus ``ratio``.

    ``counts`` is ``(doc_id, feature, n)``; ``docs`` lists every corpus
    document.  The dictionary is broadcast only after a count proves it
    small; the list of dimensions is a bounded dimension table.
    """
    lex = normalised_lexicon(lexicon)
    lex_b = broadcast_if_small(lexicon.sparkSession, lex)
    matched = counts.join(lex_b, "feature", "inner")
    per_dim = matched.groupBy("doc_id", "score_type").agg(
        (F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("score")
    )
    dims = small_values(lex, "score_type", 10_000)
    grid = docs.select("doc_id", F.explode(F.array(*[F.lit(d) for d in dims])).alias("score_type"))
    scores = grid.join(per_dim, ["doc_id", "score_type"], "left").select(
        "doc_id", "score_type", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    lex_words = lex.select("feature").distinct()
    in_lex = counts.join(broadcast_if_small(lexicon.sparkSession, lex_words), "feature", "left_semi")
    matched_n = in_lex.groupBy("doc_id").agg(F.sum("n").alias("_m"))
    total_n = counts.groupBy("doc_id").agg(F.sum("n").alias("_t"))
    ratio = (
        docs.select("doc_id")
        .join(total_n, "doc_id", "left")
        .join(matched_n, "doc_id", "left")
        .select(
            "doc_id",
            F.lit("ratio").alias("score_type"),
            F.when(F.coalesce("_t", F.lit(0)) == 0, F.lit(0.0))
            .otherwise(
                F.try_divide(
                    F.coalesce("_m", F.lit(0)).cast("double"),
                    F.nullif(F.col("_t") - F.coalesce("_m", F.lit(0)), F.lit(0)).cast("double"),
                )
            )
            .alias("score"),
        )
    )
    return scores.unionByName(ratio)


def scores_by_group(scores: DataFrame, labels: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Mean score per (label, dimension) over the label's documents; ratio rows dropped.

    With ``drop_unmatched`` documents with no matched token in any dimension
    are left out.
    """
    dims = scores.where(F.col("score_type") != "ratio")
    if drop_unmatched:
        any_match = (
            scores.where(F.col("score_type") == "ratio")
            .where(F.col("score").isNull() | (F.col("score") > 0))
            .select("doc_id")
        )
        dims = dims.join(any_match, "doc_id", "left_semi")
    return (
        dims.join(labels.select("doc_id", "label"), "doc_id", "inner")
        .groupBy("label", "score_type")
        .agg(F.avg("score").alias("mean_score"), F.count("*").cast("long").alias("n_docs"))
    )
