"""Collocation and co-occurrence jobs over the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import collocation as coll
from lexigroup.plans import keywords as keyword_jobs
from lexigroup.plans import shared

# Word families of the study, each named by its first word.
FAMILIES = {
    "equity": ["equity", "fair", "fairness", "unfair"],
    "justice": ["justice", "just", "rights"],
    "water": ["water", "flows", "allocation", "allocations"],
}
# Probe words for co-occurrence.
COOCCURRENCE_PROBES = ["equity", "fair", "fairness", "justice", "just", "rights", "unfair"]


def _segs(spark: SparkSession, root: str) -> DataFrame:
    return shared.segments(spark, root, "features")


def collocates(spark: SparkSession, root: str, window: int = 10, k: int = 10) -> DataFrame:
    """Collocates of each label's top keywords against the rest of the label's text."""
    targets = keyword_jobs.top_keywords(spark, root).select(
        "label", F.col("feature").alias("target"), F.array(F.col("feature")).alias("words")
    )
    out = coll.collocates(_segs(spark, root), targets, "label", window, k)
    return out.select(
        "label", F.col("target").alias("keyword"), "feature", "chi2", "n_inside", "n_outside", "rank", "collocates"
    )


def collocates_by_collection(spark: SparkSession, root: str, window: int = 10, k: int = 10, top: int = 50) -> DataFrame:
    """Collocates of each collection's top keywords against the rest of that collection's text.

    The same analysis as ``collocates`` with the collection, not the
    stakeholder group, as the group: it shows how the inquiries themselves
    frame their most distinctive words.
    """
    from lexigroup.operators import keywords as kw
    from lexigroup.operators.keyness import keyness

    weights = kw.presence_weights(shared.term_counts(spark, root), "collection", keyword_jobs.MIN_DOCFREQ)
    groups = shared.documents(spark, root).select("collection").distinct()
    tops = kw.top_keywords(keyness(weights, groups, "collection", with_p=False), "collection", top, with_p=False)
    targets = tops.select("collection", F.col("feature").alias("target"), F.array(F.col("feature")).alias("words"))
    out = coll.collocates(_segs(spark, root), targets, "collection", window, k)
    return out.select(
        "collection", F.col("target").alias("keyword"), "feature", "chi2", "n_inside", "n_outside", "rank", "collocates"
    )


def family_collocates(spark: SparkSession, root: str, window: int = 10, k: int = 20) -> DataFrame:
    """Collocates of word families for the whole corpus ('all') and for each label."""
    segs = _segs(spark, root)
    scoped = segs.select(
        "doc_id", F.explode(F.array(F.lit("all"), F.col("label"))).alias("scope"),
        "start", "core_from", "core_to", "tokens",
    )
    fams = F.array(*[F.struct(F.lit(n).alias("target"), F.array(*[F.lit(w) for w in ws]).alias("words")) for n, ws in FAMILIES.items()])
    targets = scoped.select("scope").distinct().select("scope", F.explode(fams).alias("_f")).select(
        "scope", "_f.target", "_f.words"
    )
    out = coll.collocates(scoped, targets, "scope", window, k)
    return out.select("scope", F.col("target").alias("family"), "feature", "chi2", "n_inside", "rank")


def contrast_collocates(spark: SparkSession, root: str, window: int = 10, k: int = 20) -> DataFrame:
    """Within each salient word's windows, each label's words against other labels'."""
    from lexigroup.session import small_values

    words = small_values(keyword_jobs.salient_keywords(spark, root), "word", 100_000)
    docs = shared.documents(spark, root).select("doc_id", "label")
    return coll.contrast_collocates(_segs(spark, root), docs, words, "label", window, k)


def window_cooccurrence(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Ordered feature pairs within ``window`` tokens, counted across the corpus."""
    return coll.window_pairs(shared.segments(spark, root, "cooccurrence"), window)


def top_cooccurring(spark: SparkSession, root: str, k: int = 10, min_count: int = 10) -> DataFrame:
    """Most common window neighbours of frequent probe words."""
    from lexigroup.operators.segments import core_tokens

    segs = shared.segments(spark, root, "cooccurrence")
    freq = segs.select(F.explode(core_tokens()).alias("feature")).groupBy("feature").agg(F.count("*").alias("frequency"))
    pairs = coll.window_pairs(segs, probes=COOCCURRENCE_PROBES)
    return coll.top_cooccurring(pairs, freq, COOCCURRENCE_PROBES, k, min_count)


def document_cooccurrence(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Features co-occurring with probe words in the same document, weighted by counts."""
    counts = shared.term_counts(spark, root).select("doc_id", "feature", "n")
    return coll.document_cooccurrence(counts, COOCCURRENCE_PROBES, k)
