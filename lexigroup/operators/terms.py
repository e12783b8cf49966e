"""Document-feature tables in long form: counts, presence, trimming, TF-IDF.

A document-feature matrix is kept as ``(doc_id, feature, n)`` rows, which is
sparse by construction; zeros are added only for chosen words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.functions.tokens import lower_all
from lexigroup.session import broadcast_if_small


def term_counts(tokens: DataFrame, keys=("doc_id",), tokens_col: str = "tokens") -> DataFrame:
    """Occurrences of each lower-cased feature per document.

    Partial aggregation folds repeats inside each task before the shuffle.
    """
    return (
        tokens.select(*keys, F.explode(lower_all(tokens_col)).alias("feature"))
        .groupBy(*keys, "feature")
        .agg(F.count("*").alias("n"))
    )


def presence(tokens: DataFrame, keys=("doc_id",), tokens_col: str = "tokens") -> DataFrame:
    """One row per (document, feature) used; de-duplicated inside the row, no shuffle."""
    return tokens.select(*keys, F.explode(F.array_distinct(lower_all(tokens_col))).alias("feature"))


def document_frequency(pres: DataFrame) -> DataFrame:
    return pres.groupBy("feature").agg(F.count("*").alias("docfreq"))


def frequent_features(counts: DataFrame, min_docfreq: int | None = None, min_termfreq: int | None = None) -> DataFrame:
    """``(feature)``: those with document / total frequency at or above the bounds."""
    vocab = counts.groupBy("feature").agg(F.count("*").alias("_df"), F.sum("n").alias("_tf"))
    cond = F.lit(True)
    if min_docfreq is not None:
        cond = cond & (F.col("_df") >= min_docfreq)
    if min_termfreq is not None:
        cond = cond & (F.col("_tf") >= min_termfreq)
    return vocab.where(cond).select("feature")


def trim_terms(
    counts: DataFrame, min_docfreq: int | None = None, min_termfreq: int | None = None
) -> DataFrame:
    """Keep features with document / total frequency at or above the bounds."""
    kept = frequent_features(counts, min_docfreq, min_termfreq)
    return counts.join(broadcast_if_small(counts.sparkSession, kept), "feature", "left_semi")


def boolean_weights(counts: DataFrame) -> DataFrame:
    return counts.withColumn("n", F.lit(1).cast("long"))


def tfidf_weights(counts: DataFrame, n_documents) -> DataFrame:
    """``(n / document tokens) * log10(documents / df)`` per document and feature.

    ``n_documents`` is an int or a one-row DataFrame with the number of
    documents, empty ones included; a DataFrame becomes a scalar subquery.
    Document totals and document frequencies are aggregates joined back on
    their keys, without moving the counts if they are small.
    """
    spark = counts.sparkSession
    totals = counts.groupBy("doc_id").agg(F.sum("n").alias("_total"))
    dfreq = counts.groupBy("feature").agg(F.count("*").alias("_df"))
    if isinstance(n_documents, (int, float)):
        d = F.lit(float(n_documents))
    else:
        d = n_documents.select(F.col(n_documents.columns[0])).scalar()
    joined = counts.join(broadcast_if_small(spark, dfreq), "feature").join(broadcast_if_small(spark, totals), "doc_id")
    return joined.select(
        "doc_id",
        "feature",
        (F.col("n") / F.col("_total") * F.log10(d.cast("double") / F.col("_df"))).alias("weight"),
    )


def group_terms(weights: DataFrame, docs: DataFrame, by: str, value: str = "weight") -> DataFrame:
    """Sum document weights by a document variable."""
    return (
        weights.join(docs.select("doc_id", by), "doc_id")
        .groupBy(by, "feature")
        .agg(F.sum(value).alias(value))
    )


def ranked(df: DataFrame, by, order, k: int | None = None, rank_col: str = "rank", ties: str = "row") -> DataFrame:
    """Rank rows within groups; keep the best ``k`` when given.

    ``ties``: ``row`` (row_number, order decides ties), ``min`` (rank) or
    ``dense`` (dense_rank).  With a literal ``k`` Spark applies a partial
    per-task limit before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    fn = {"row": F.row_number, "min": F.rank, "dense": F.dense_rank}[ties]
    out = df.withColumn(rank_col, fn().over(w).cast("int"))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def level_of(col: str, levels: list) -> Column:
    """The place of a value in an explicit category order, from 1; unknown values come last."""
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    return F.when(position > 0, position).otherwise(F.lit(len(levels) + 1)).cast("int")


def order_by_levels(df: DataFrame, col: str, levels: list, *then) -> DataFrame:
    """Sort by an explicit category order of ``col`` (unknown values last), then by ``then``."""
    return df.orderBy(level_of(col, levels), *then)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in the given order, ranked from 1.

    Every task keeps its own first ``n`` rows, so only these are gathered.
    """
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
