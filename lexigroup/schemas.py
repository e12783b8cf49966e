"""Declared schemas and fixed vocabularies of the corpus tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine stakeholder label columns of the label sheet, in the order that
# settles a repeated priority (earlier column wins).
LABEL_COLUMNS = [
    "environmental",
    "regional",
    "consumptive",
    "research",
    "firstnations",
    "resourcemanagers",
    "government",
    "commercialnon",
    "electedrep",
]

# Label given to a sheet row whose nine label cells are all blank.
FALLBACK_LABEL = "notcategorisable"

# Document formats a manifest may list; '' means withheld.
KNOWN_FORMATS = ["pdf", "pdf-ocr", "pdf-mixed", "pdf-handwritten", "pdf-vector-ocr", "txt", "skip", ""]

# Formats whose documents are kept with empty text.
EMPTY_TEXT_FORMATS = ["skip", "pdf-handwritten", ""]

# Block channels used by each format, in the order they are joined on a page.
FORMAT_CHANNELS = {
    "pdf": ["text"],
    "txt": ["text"],
    "pdf-ocr": ["image_ocr"],
    "pdf-mixed": ["text", "image_ocr"],
    "pdf-vector-ocr": ["page_ocr"],
}

CHANNEL_ORDER = {"text": 0, "image_ocr": 1, "page_ocr": 2}

# Default last page when a manifest row gives no end page (2^32).
DEFAULT_PAGE_END = 4294967296

S = T.StringType()
L = T.LongType()
I = T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "inquiry_catalogue": T.StructType(
        [T.StructField(c, S) for c in [
            "collection", "name", "url", "terms_of_reference", "manifest_file", "notes",
            "boilerplate_regex", "context",
        ]]
    ),
    "manifest_rows": T.StructType(
        [T.StructField(c, S) for c in [
            "collection", "id", "submitter", "submission_url", "format", "attachment_urls",
        ]]
        + [T.StructField("page_start", L), T.StructField("page_end", L)]
    ),
    "page_blocks": T.StructType(
        [
            T.StructField("collection", S),
            T.StructField("submission_id", S),
            T.StructField("page", I),
            T.StructField("block_no", I),
            T.StructField("channel", S),
            T.StructField("image_id", S),
            T.StructField("text", S),
            T.StructField("error", S),
        ]
    ),
    "label_sheet": T.StructType(
        [T.StructField(c, S) for c in [
            "collection", "submission_id", "filepath", "url", "submitter",
            "submitter_normalised", "submitter_canonical",
        ]]
        + [T.StructField(c, I) for c in LABEL_COLUMNS]
    ),
    "posts": T.StructType(
        [
            T.StructField("post_id", L),
            T.StructField("user_id", L),
            T.StructField("ts", T.TimestampType()),
            T.StructField("text", S),
            T.StructField("repost_of", L),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "listing_pages": T.StructType(
        [
            T.StructField("page_id", L),
            T.StructField("collection", S),
            T.StructField("url", S),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("html", S),
        ]
    ),
    "hansard_pages": T.StructType(
        [
            T.StructField("page_id", L),
            T.StructField("debate_id", L),
            T.StructField("date", T.DateType()),
            T.StructField("url", S),
            T.StructField("page_html", S),
        ]
    ),
    "debate_titles": T.StructType([T.StructField("debate_id", L), T.StructField("title", S)]),
    "page_metadata": T.StructType(
        [T.StructField("page_id", L), T.StructField("key", S), T.StructField("value", S)]
    ),
    "lexicon_weights": T.StructType(
        [T.StructField("feature", S), T.StructField("score_type", S), T.StructField("weight", T.DoubleType())]
    ),
}

SCHEMAS |= {
    "stop_words": T.StructType([T.StructField("word", S), T.StructField("layer", S)]),
    "manifest_overrides": T.StructType([T.StructField(c, S) for c in ["collection", "id", "submission_url", "format"]]),
    "article_pages": T.StructType(
        [T.StructField("page_id", L), T.StructField("url", S), T.StructField("fetched_at", T.TimestampType()), T.StructField("html", S)]
    ),
    "submission_files": T.StructType(
        [T.StructField("file_id", L)] + [T.StructField(c, S) for c in ["collection", "submission_id", "submitter", "path", "content"]]
    ),
}

MANIFEST_COLUMNS = ["id", "submitter", "submission_url", "format", "attachment_urls", "page_start", "page_end"]
