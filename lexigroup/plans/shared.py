"""Shared inputs of the analyses, materialised once per session.

The labelled corpus and its token table feed dozens of analyses.  Rather
than rebuild them inside every job, the first job of a session writes them
as Parquet under the shared checkpoint folder and later jobs read that
table back.  A written table also cuts the lineage, so a lost executor
re-reads Parquet instead of re-running the corpus build.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.functions.text import fold_quotes
from lexigroup.functions.tokens import statistics_tokens
from lexigroup.plans import corpus as corpus_jobs
from lexigroup.session import full_path, small_values, work_path
from lexigroup.sources.tables import read_table

_LOCK = threading.RLock()
_WRITTEN: dict[tuple, str] = {}


def _signature(spark: SparkSession, root: str) -> str:
    """A value that changes with the names, sizes and modification times of the input files."""
    try:
        parts = []
        for name in sorted(os.listdir(root)):
            st = os.stat(os.path.join(root, name))
            parts.append(f"{name}:{st.st_size}:{int(st.st_mtime)}")
        return str(abs(hash("|".join(parts))))
    except OSError:
        # Only Spark can list the folder; the contents are not read.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
        state = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("h"), F.bit_xor("h")).first()
        return f"{state[0]}-{state[1] or 0}"


def materialized(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` once per session and input, then read it back."""
    app = spark.sparkContext.applicationId
    sig = _signature(spark, root)
    key = (app, full_path(root), name, sig)
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            path = work_path(spark, root, "tables", f"{name}-{app}-{sig}")
            build().write.mode("overwrite").parquet(path)
            _WRITTEN[key] = path
    return spark.read.parquet(path)


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The labelled corpus (doc_id, collection, name, context, label, author_normalised, text)."""
    return materialized(spark, root, "corpus", lambda: corpus_jobs.labelled_corpus(spark, root))


def tokens(spark: SparkSession, root: str, stopwords: Iterable[str] = (), min_nchar: int = 2) -> DataFrame:
    """Statistics-preset tokens of every corpus document without stop words and short tokens."""
    stop = sorted({w.lower() for w in stopwords})

    def build() -> DataFrame:
        c = corpus(spark, root)
        return c.select("doc_id", "label", "collection", statistics_tokens("text", stop, min_nchar).alias("tokens"))

    return materialized(spark, root, variant("tokens", stop, min_nchar), build)


def variant(name: str, stop: list[str], min_nchar: int = 2) -> str:
    """The name of a table for the given token filters; the default ones add nothing."""
    if not stop and min_nchar == 2:
        return name
    return f"{name}-{hashlib.sha1(repr((stop, min_nchar)).encode()).hexdigest()[:12]}"


def stop_list(spark: SparkSession, root: str, layers: Iterable[str]) -> list[str]:
    """The words of the named layers of ``stop_words`` in lower case, with straight apostrophes."""
    words = read_table(spark, root, "stop_words").where(F.col("layer").isin(*layers))
    return small_values(words.select(F.lower(fold_quotes("word")).alias("word")), "word")


def features(spark: SparkSession, root: str) -> DataFrame:
    """Tokens lower-cased: the features of the analyses, one array per document."""
    t = tokens(spark, root)
    return t.select("doc_id", "label", "collection", F.transform("tokens", lambda x: F.lower(x)).alias("features"))


def tokens_with(spark: SparkSession, root: str, preset: str, name: str | None = None) -> DataFrame:
    """Tokens of another preset (reading, default, words), materialised the same way."""
    from lexigroup.functions.tokens import tokenize

    def build() -> DataFrame:
        c = corpus(spark, root)
        return c.select("doc_id", "label", "collection", tokenize("text", preset).alias("tokens"))

    return materialized(spark, root, name or f"tokens_{preset}", build)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the labelled documents one page per row, written once per session."""
    from lexigroup.operators import labels as lab
    from lexigroup.operators import prepare as prep

    def build() -> DataFrame:
        primary = lab.primary_labels(corpus_jobs.accepted_labels(spark, root))
        return prep.labelled_pages(
            read_table(spark, root, "manifest_rows"),
            read_table(spark, root, "page_blocks"),
            read_table(spark, root, "inquiry_catalogue"),
            primary,
        )

    return materialized(spark, root, "page_texts", build)


def segments(spark: SparkSession, root: str, preset: str = "features") -> DataFrame:
    """Overlapping token segments of every corpus document, written once per session.

    ``preset`` is ``features`` (lower-cased statistics tokens) or a
    tokenising preset.  Tokens are made page by page and segments are
    assembled by a shuffle on (document, segment), so no step holds a whole
    long document in one row or one task.
    """
    from lexigroup.functions.tokens import tokenize
    from lexigroup.operators.segments import segments_from_pages

    def build() -> DataFrame:
        pages = page_texts(spark, root)
        if preset == "features":
            toks = F.transform(statistics_tokens("text"), lambda x: F.lower(x))
        else:
            toks = tokenize("text", preset)
        paged = pages.select("doc_id", "label", "collection", "page", toks.alias("tokens"))
        return segments_from_pages(paged, keys=("doc_id", "label", "collection"))

    return materialized(spark, root, f"segments_{preset}", build)


def term_counts(spark: SparkSession, root: str, stopwords: Iterable[str] = ()) -> DataFrame:
    """``(doc_id, label, collection, feature, n)``: feature counts of every corpus document without stop words.

    Counted over segment cores, so a very long document is spread over many
    tasks.
    """
    from lexigroup.operators.segments import feature_counts

    stop = sorted({w.lower() for w in stopwords})

    def build() -> DataFrame:
        if stop:
            words = spark.createDataFrame([(w,) for w in stop], "feature string")
            return term_counts(spark, root).join(F.broadcast(words), "feature", "left_anti")
        return feature_counts(segments(spark, root, "features"), ("doc_id", "label", "collection"))

    return materialized(spark, root, variant("term_counts", stop), build)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of every corpus document, empty ones included, without its text.

    ``(doc_id, label, collection, name, context, author_normalised)``, built
    from the valid manifest records and the primary labels, so analyses that
    need the document list never read assembled texts.
    """
    from lexigroup.functions.text import normalise_author, strip_ws
    from lexigroup.operators import labels as lab
    from lexigroup.operators import prepare as prep

    def build() -> DataFrame:
        catalogue = read_table(spark, root, "inquiry_catalogue")
        records, _ = prep.manifest_records(read_table(spark, root, "manifest_rows"), catalogue)
        primary = lab.primary_labels(corpus_jobs.accepted_labels(spark, root))
        cat = F.broadcast(catalogue.select("collection", "name", "context"))
        return records.join(primary, ["collection", "id"], "inner").join(cat, "collection", "left").select(
            F.concat_ws(" ", "collection", "id").alias("doc_id"),
            "label",
            "collection",
            "name",
            "context",
            normalise_author(strip_ws("submitter")).alias("author_normalised"),
        )

    return materialized(spark, root, "documents", build)
