"""Similarity jobs: groups by TF-IDF, and repeated submissions by one author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import similarity as sim
from lexigroup.operators import terms
from lexigroup.plans import shared
from lexigroup.session import small_values


def _tfidf(spark: SparkSession, root: str) -> DataFrame:
    counts = shared.term_counts(spark, root).select("doc_id", "feature", "n")
    n_docs = shared.documents(spark, root).agg(F.count("*").alias("D"))
    return terms.tfidf_weights(counts, n_docs)


def group_similarity(spark: SparkSession, root: str, by: str = "collection") -> DataFrame:
    """Cosine between groups' summed TF-IDF vectors, with complete-linkage leaf order."""
    corpus = shared.documents(spark, root)
    summed = terms.group_terms(_tfidf(spark, root), corpus, by, "weight").select(
        F.col(by).alias("grp"), "feature", F.col("weight").alias("value")
    )
    groups = small_values(corpus, by, sim.MAX_LINKAGE_KEYS)
    cos = sim.cosine_matrix(summed, "grp", groups).cache()
    order, _ = sim.complete_linkage(groups, sim.linkage_inputs(cos, groups))
    position = {g: i + 1 for i, g in enumerate(order)}
    return cos.select(
        F.col("left").alias("left_group"),
        F.col("right").alias("right_group"),
        "cosine",
        sim.lookup(position, F.col("left")).cast("int").alias("left_order"),
        sim.lookup(position, F.col("right")).cast("int").alias("right_order"),
    )


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard (feature presence) and TF-IDF cosine between one author's documents."""
    corpus = shared.documents(spark, root).select("doc_id", "collection", "author_normalised")
    return sim.compare_documents(sim.same_author_blocks(corpus), _tfidf(spark, root))
