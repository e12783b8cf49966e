"""Keyword, frequency and document-feature jobs over the labelled corpus."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import keywords as kw
from lexigroup.operators import terms
from lexigroup.operators.numbering import number_rows
from lexigroup.plans import shared
from lexigroup.session import broadcast_if_small, work_path
from lexigroup.sources.tables import read_table

MIN_DOCFREQ = 10


def tokenize_corpus(spark: SparkSession, root: str, stopwords: Iterable[str] = (), min_nchar: int = 2) -> DataFrame:
    """Statistics-preset tokens of every corpus document, persisted.

    Left out are tokens with fewer than ``min_nchar`` characters and those
    whose lower case is in ``stopwords``.

    The token table is written once under the shared folder and read back,
    so every later analysis in the session starts from Parquet.
    """
    return shared.tokens(spark, root, stopwords, min_nchar).select("doc_id", "label", "collection", "tokens")


def keyness(spark: SparkSession, root: str, min_docfreq: int = MIN_DOCFREQ) -> DataFrame:
    """Signed chi-squared of every kept feature for each label, on document presence."""
    counts = shared.term_counts(spark, root)
    return kw.keyness_by_presence(counts, shared.documents(spark, root), "label", min_docfreq).select(
        "label", "feature", "chi2", "p", "n_target", "n_reference"
    )


def top_keywords(
    spark: SparkSession, root: str, k: int = 50, min_docfreq: int = MIN_DOCFREQ, stopwords: Iterable[str] = ()
) -> DataFrame:
    """The ``k`` most distinctive features of each label, by presence keyness.

    The result is small (k x labels) and feeds collocates, concordance
    samples and densities, so it is written once per session and input.
    """
    stop = sorted(stopwords)

    def build() -> DataFrame:
        weights = kw.presence_weights(shared.term_counts(spark, root, stop), "label", min_docfreq)
        from lexigroup.operators.keyness import keyness as score

        docs = shared.documents(spark, root)
        scores = score(weights, docs.select("label").distinct(), "label", with_p=False)
        return kw.top_keywords(scores, "label", k).select(
            "label", "rank", "feature", "chi2", "p", "n_target", "n_reference"
        )

    return shared.materialized(spark, root, shared.variant(f"top_keywords_k{k}_df{min_docfreq}", stop), build)


def keyword_matrix(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Keyness by label and by collection under presence and count weights."""
    return kw.keyword_matrix(
        shared.term_counts(spark, root), shared.documents(spark, root), ("label", "collection"), MIN_DOCFREQ, k
    )


def collection_folds(catalogue: DataFrame) -> DataFrame:
    """Hold-out folds: one per collection, phases sharing a name held out together.

    A fold is named after the first of its collections; the ``original``
    fold holds out nothing.
    """
    named = catalogue.select("collection", "name")
    first = named.groupBy("name").agg(F.min("collection").alias("fold"))
    folds = named.join(first, "name").select("fold", "collection")
    original = catalogue.sparkSession.createDataFrame([("original", None)], "fold string, collection string")
    return folds.unionByName(original)


def keyword_sensitivity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten keywords per label with each fold of collections held out."""
    folds = collection_folds(read_table(spark, root, "inquiry_catalogue"))
    return kw.keyword_sensitivity(
        shared.term_counts(spark, root), shared.documents(spark, root), folds, "label", MIN_DOCFREQ, k
    )


def keyword_stability(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How many of each label's original top-k keywords stay in its top k with each fold held out.

    One row per (fold, label) with ``kept`` (keywords shared with the
    original list) and ``share`` (kept / size of the original list).  A label
    absent from a fold (all its documents held out) keeps nothing.
    """
    tops = keyword_sensitivity(spark, root, k)
    original = tops.where(F.col("fold") == "original").select("label", "feature")
    sizes = original.groupBy("label").agg(F.count("*").alias("_n"))
    from lexigroup.session import small_values

    folds = small_values(tops, "fold", 100_000)
    grid = sizes.select("label", "_n", F.explode(F.array(*[F.lit(f) for f in folds])).alias("fold"))
    shared_words = (
        tops.join(original, ["label", "feature"], "inner")
        .groupBy("fold", "label")
        .agg(F.count("*").alias("_kept"))
    )
    return grid.join(shared_words, ["fold", "label"], "left").select(
        "fold",
        "label",
        F.coalesce("_kept", F.lit(0)).cast("long").alias("kept"),
        (F.coalesce("_kept", F.lit(0)) / F.col("_n")).alias("share"),
    )


def _top_words(spark: SparkSession, root: str) -> DataFrame:
    return top_keywords(spark, root).select(F.col("feature").alias("word")).distinct()


def keyword_density(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label's documents using each top keyword, zeros included."""
    return kw.keyword_density(
        shared.term_counts(spark, root), shared.documents(spark, root), _top_words(spark, root), "label"
    )


def salient_keywords(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Top keywords reaching ``threshold`` percent of documents in some label."""
    return kw.salient_keywords(keyword_density(spark, root), threshold, "label")


def keyword_selections(spark: SparkSession, root: str, per_group: int = 5) -> DataFrame:
    """Each label's first ``per_group`` top keywords as profile selections."""
    return top_keywords(spark, root).where(F.col("rank") <= per_group).select(
        F.col("label").alias("keyword_from"), F.col("feature").alias("word"), F.col("rank").alias("word_order")
    )


def keyword_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Density of each label's chosen words in every label, with collocate lists."""
    from lexigroup.plans import collocation as coll

    density = keyword_density(spark, root)
    lists = coll.collocates(spark, root).select("label", "keyword", "collocates").distinct()
    return kw.keyword_profiles(density, keyword_selections(spark, root), lists, "label").select(
        "keyword_from", "word", "label", "pct", "own", "word_order", "collocates"
    )


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return shared.term_counts(spark, root)


def top_terms_by_group(spark: SparkSession, root: str, n: int = 20, stopwords: Iterable[str] = ()) -> DataFrame:
    """Most frequent features per label with frequency, rank and document frequency."""
    by_label = shared.term_counts(spark, root, stopwords).groupBy("label", "feature").agg(
        F.sum("n").alias("frequency"), F.count("*").alias("docfreq")
    )
    return terms.ranked(
        by_label, ["label"], [F.col("frequency").desc(), F.col("feature").asc()], n
    ).select("label", "rank", "feature", F.col("frequency").cast("long"), F.col("docfreq").cast("long"))


def shared_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """How many labels have each feature in their top-20 frequency list."""
    top = top_terms_by_group(spark, root, 20)
    return top.groupBy("feature").agg(
        F.count("*").cast("long").alias("n_groups"),
        F.array_join(F.array_sort(F.collect_list("label")), ", ").alias("groups"),
    )


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide frequency and document frequency of every feature."""
    return _counts(spark, root).groupBy("feature").agg(
        F.sum("n").cast("long").alias("frequency"), F.count("*").cast("long").alias("docfreq")
    )


def type_token_ratio(spark: SparkSession, root: str, min_termfreq: int = 5) -> DataFrame:
    """Distinct kept features over kept tokens per document (words preset, trimmed)."""
    words = _counts(spark, root).where(~F.col("feature").rlike(r"\p{Nd}")).select("doc_id", "feature", "n")
    kept = terms.trim_terms(words, min_termfreq=min_termfreq)
    per_doc = kept.groupBy("doc_id").agg(F.count("*").alias("n_types"), F.sum("n").alias("n_tokens"))
    docs = shared.documents(spark, root).select("doc_id")
    return docs.join(per_doc, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_types", F.lit(0)).cast("long").alias("n_types"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.try_divide(F.col("n_types").cast("double"), F.col("n_tokens").cast("double")).alias("ttr"),
    )


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Proportional TF x inverse document frequency for every document and feature."""
    counts = _counts(spark, root).select("doc_id", "feature", "n")
    n_docs = shared.documents(spark, root).agg(F.count("*").alias("D"))
    return terms.tfidf_weights(counts, n_docs)


PROBE_WORDS = ["equity", "fairness", "justice", "water"]


def probe_counts(spark: SparkSession, root: str, words: list[str] = PROBE_WORDS) -> DataFrame:
    """One count column per probe word for every corpus document, zeros included.

    Count rows are filtered to the probe words and pivoted over that fixed
    list, then joined to the document list, so documents without a probe
    word get zeros.
    """
    return word_count_columns(spark, root, words, "")


def word_count_columns(spark: SparkSession, root: str, words: list[str], prefix: str) -> DataFrame:
    """``doc_id`` and one count column per word (named ``prefix + word``), zeros included."""
    wide = (
        _counts(spark, root)
        .where(F.col("feature").isin(words))
        .groupBy("doc_id")
        .pivot("feature", words)
        .agg(F.sum("n"))
    )
    docs = shared.documents(spark, root).select("doc_id")
    return docs.join(wide, "doc_id", "left").select(
        "doc_id", *[F.coalesce(F.col(f"`{w}`"), F.lit(0)).cast("long").alias(prefix + w) for w in words]
    )


def flag_documents(
    spark: SparkSession,
    root: str,
    include: str = "^(equit|fair|just)",
    exclude: str = "^(justif|fairly)",
) -> DataFrame:
    """Flag documents using any vocabulary feature matching ``include`` but not ``exclude``."""
    used = _counts(spark, root).where(F.col("feature").rlike(include) & ~F.col("feature").rlike(exclude))
    per_doc = used.groupBy("doc_id").agg(F.sum("n").alias("_n"))
    docs = shared.documents(spark, root).select("doc_id")
    return docs.join(per_doc, "doc_id", "left").select(
        "doc_id", (F.coalesce("_n", F.lit(0)) > 0).alias("flagged"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_terms")
    )


def model_input(spark: SparkSession, root: str, min_docfreq: int = MIN_DOCFREQ) -> DataFrame:
    """Trimmed (doc_id, feature, n) counts with the feature's vocabulary index.

    The vocabulary index is the place of the feature in binary order, from 0.
    """
    counts = _counts(spark, root).select("doc_id", "feature", "n")
    indexed = number_rows(terms.frequent_features(counts, min_docfreq), [F.col("feature").asc()], "place")
    return counts.join(broadcast_if_small(spark, indexed), "feature").select(
        "doc_id", "feature", (F.col("place") - 1).cast("int").alias("term_index"), F.col("n").cast("long")
    )


def lemmatize_tokens(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace lower-cased tokens with their lemma from a (form, lemma) table.

    Tokens are exploded with their position, joined to the lemma table and
    gathered again in order.  The lemma table is broadcast only when a count
    proves it small; otherwise the join shuffles.
    """
    spark = tokens.sparkSession
    lem = broadcast_if_small(spark, lemmas.select(F.col("form"), F.col("lemma")).distinct())
    exploded = tokens.select("doc_id", F.posexplode(F.transform("tokens", lambda x: F.lower(x))).alias("pos", "form"))
    mapped = exploded.join(lem, "form", "left").select(
        "doc_id", "pos", F.coalesce("lemma", "form").alias("token")
    )
    gathered = mapped.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    out = tokens.select("doc_id").join(gathered, "doc_id", "left")
    return out.select(
        "doc_id",
        F.coalesce(F.transform("_t", lambda x: x["token"]), F.array().cast("array<string>")).alias("tokens"),
    )


def persisted_tokens_path(spark: SparkSession, root: str) -> str:
    return work_path(spark, root, "tokens")
