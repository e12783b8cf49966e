"""Parliamentary speeches: choose pages, extract their text, add them to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.functions.text import normalise_author
from lexigroup.operators import web
from lexigroup.plans.corpus import ALL_LABELS, corpus_tables
from lexigroup.session import work_path
from lexigroup.sources import sinks
from lexigroup.sources.tables import read_table

# Debate titles of the water debates the study reads.
WATER_DEBATES = [
    "Water Amendment Bill Second Reading",
    "Lower River Allocation Plan",
    "MATTERS OF PUBLIC IMPORTANCE Basin Plan",
]
SPEECH_COLLECTION = "parliament_speeches"
SPEECH_LABEL = "electedrep"
#: Name under which this module writes to the stored corpus.
WRITER = "speeches"


def select_pages(
    pages: DataFrame, debates: DataFrame, metadata: DataFrame, since: str = "2008-01-01", titles=WATER_DEBATES
) -> DataFrame:
    """Pages from ``since`` on a listed debate that have a speaker; smallest speaker kept."""
    speakers = metadata.where(F.col("key") == "speaker").groupBy("page_id").agg(F.min("value").alias("speaker"))
    named = debates.select("debate_id", F.regexp_replace("title", r"\r\n|\r|\n", " ").alias("title"))
    return (
        pages.where(F.col("date") >= F.lit(since).cast("date"))
        .join(named.where(F.col("title").isin(list(titles))), "debate_id", "inner")
        .join(speakers, "page_id", "inner")
        .select(
            "page_id",
            F.col("page_id").cast("string").alias("id"),
            "date",
            "title",
            "speaker",
            "url",
            F.lit("txt").alias("format"),
        )
    )


def select_speeches(spark: SparkSession, root: str, since: str = "2008-01-01", titles=WATER_DEBATES) -> DataFrame:
    """The speech manifest of the debates named in ``titles``, by default the water debates, with a speaker."""
    return select_pages(
        read_table(spark, root, "hansard_pages"),
        read_table(spark, root, "debate_titles"),
        read_table(spark, root, "page_metadata"),
        since,
        titles,
    )


def speech_texts(spark: SparkSession, root: str, drop_scripts: bool = False) -> DataFrame:
    """Plain text of every parliamentary page, written as shards keyed by page id."""
    pages = read_table(spark, root, "hansard_pages")
    texts = web.html_to_text(pages, "page_html", drop_scripts)
    out = work_path(spark, root, "speeches", "texts")
    sinks.write_texts(texts, out, "page_id", replace=True)
    return spark.read.parquet(out).select("page_id", "text")


def speech_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Selected speeches as documents of the parliament collection, labelled electedrep.

    Writes a speech manifest and replaces the speeches among the stored
    documents, and nothing else.
    """
    chosen = select_speeches(spark, root)
    texts = web.html_to_text(read_table(spark, root, "hansard_pages").join(chosen.select("page_id"), "page_id", "left_semi"), "page_html")
    docs = chosen.join(texts, "page_id").select(
        F.lit(SPEECH_COLLECTION).alias("collection"),
        "id",
        F.col("speaker").alias("author"),
        normalise_author("speaker").alias("author_normalised"),
        "format",
        "url",
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(SPEECH_LABEL).alias("label"),
    )
    manifest = chosen.select(
        F.lit(SPEECH_COLLECTION).alias("collection"),
        "id",
        F.col("speaker").alias("submitter"),
        F.col("url").alias("submission_url"),
        "format",
        F.lit("").alias("attachment_urls"),
        F.lit(None).cast("long").alias("page_start"),
        F.lit(None).cast("long").alias("page_end"),
    )
    sinks.write_manifest(manifest, work_path(spark, root, "speeches", "manifest"), replace=True)
    catalogue = read_table(spark, root, "inquiry_catalogue").select("collection", "name", "context")
    as_documents = docs.join(F.broadcast(catalogue), "collection", "left").select(
        "collection", "id", "name", "context", "url", "format", "author", "author_normalised", "text",
        F.lit(0).cast("long").alias("n_blocks"),
        F.lit("").alias("attachment_urls"),
        F.lit(None).cast("long").alias("page_start"),
        F.lit(None).cast("long").alias("page_end"),
        *(F.lit(1 if c == SPEECH_LABEL else None).cast("int").alias(c) for c in ALL_LABELS),
    )
    tables = corpus_tables(spark, root)
    tables.write({"documents": as_documents}, WRITER)
    stored = tables.read("documents", writer=WRITER)
    return stored.select("collection", "id", "author", "author_normalised", "format", "url", "text", F.lit(SPEECH_LABEL).alias("label"))
